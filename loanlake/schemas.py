"""Fixed layouts of the delivered loan files, the industry lookup and the enriched table.

Loan files bind their 53 fields by position, so the order below is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 53 fields of a delivered loan file, in file order, with the type each field is read as.
LOAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("LoanNumber", T.StringType()),
    ("DateApproved", T.StringType()),
    ("SBAOfficeCode", T.StringType()),
    ("ProcessingMethod", T.StringType()),
    ("BorrowerName", T.StringType()),
    ("BorrowerAddress", T.StringType()),
    ("BorrowerCity", T.StringType()),
    ("BorrowerState", T.StringType()),
    ("BorrowerZip", T.StringType()),
    ("LoanStatusDate", T.DateType()),
    ("LoanStatus", T.StringType()),
    ("Term", T.IntegerType()),
    ("SBAGuarantyPercentage", T.IntegerType()),
    ("InitialApprovalAmount", T.DoubleType()),
    ("CurrentApprovalAmount", T.DoubleType()),
    ("UndisbursedAmount", T.IntegerType()),
    ("FranchiseName", T.StringType()),
    ("ServicingLenderLocationID", T.StringType()),
    ("ServicingLenderName", T.StringType()),
    ("ServicingLenderAddress", T.StringType()),
    ("ServicingLenderCity", T.StringType()),
    ("ServicingLenderState", T.StringType()),
    ("ServicingLenderZip", T.StringType()),
    ("RuralUrbanIndicator", T.StringType()),
    ("HubzoneIndicator", T.StringType()),
    ("LMIIndicator", T.StringType()),
    ("BusinessAgeDescription", T.StringType()),
    ("ProjectCity", T.StringType()),
    ("ProjectCountyName", T.StringType()),
    ("ProjectState", T.StringType()),
    ("ProjectZip", T.StringType()),
    ("CD", T.StringType()),
    ("JobsReported", T.IntegerType()),
    ("NAICSCode", T.DoubleType()),
    ("Race", T.StringType()),
    ("Ethnicity", T.StringType()),
    ("UTILITIES_PROCEED", T.FloatType()),
    ("PAYROLL_PROCEED", T.DoubleType()),
    ("MORTGAGE_INTEREST_PROCEED", T.DoubleType()),
    ("RENT_PROCEED", T.DoubleType()),
    ("REFINANCE_EIDL_PROCEED", T.DoubleType()),
    ("HEALTH_CARE_PROCEED", T.DoubleType()),
    ("DEBT_INTEREST_PROCEED", T.DoubleType()),
    ("BusinessType", T.StringType()),
    ("OriginatingLenderLocationID", T.StringType()),
    ("OriginatingLender", T.StringType()),
    ("OriginatingLenderCity", T.StringType()),
    ("OriginatingLenderState", T.StringType()),
    ("Gender", T.StringType()),
    ("Veteran", T.StringType()),
    ("NonProfit", T.StringType()),
    ("ForgivenessAmount", T.DoubleType()),
    ("ForgivenessDate", T.StringType()),
]

# The industry lookup file: code (read as a number) and title.
LOOKUP_FIELDS: list[tuple[str, T.DataType]] = [
    ("NAICS_code", T.DoubleType()),
    ("NAICS_Title", T.StringType()),
]

# Columns the enriched table leaves out: both join keys, the processing method, the status
# date and five servicing-lender location fields. The lender's name stays.
DROPPED_COLUMNS: list[str] = [
    "NAICS_code",
    "NAICSCode",
    "ProcessingMethod",
    "LoanStatusDate",
    "ServicingLenderLocationID",
    "ServicingLenderAddress",
    "ServicingLenderCity",
    "ServicingLenderState",
    "ServicingLenderZip",
]

# The seven declared uses of the money, as (column, short name) pairs.
PROCEED_COLUMNS: list[tuple[str, str]] = [
    ("UTILITIES_PROCEED", "utilities"),
    ("PAYROLL_PROCEED", "payroll"),
    ("MORTGAGE_INTEREST_PROCEED", "mortgage_interest"),
    ("RENT_PROCEED", "rent"),
    ("REFINANCE_EIDL_PROCEED", "refinance_eidl"),
    ("HEALTH_CARE_PROCEED", "health_care"),
    ("DEBT_INTEREST_PROCEED", "debt_interest"),
]

LOAN_COLUMNS: list[str] = [name for name, _ in LOAN_FIELDS]
LOAN_TYPES: dict[str, T.DataType] = dict(LOAN_FIELDS)
LOOKUP_COLUMNS: list[str] = [name for name, _ in LOOKUP_FIELDS]

# The 45 loan columns the enriched table keeps, in file order; NAICS_Title follows them.
ENRICHED_LOAN_COLUMNS: list[str] = [c for c in LOAN_COLUMNS if c not in DROPPED_COLUMNS]
ENRICHED_COLUMNS: list[str] = ENRICHED_LOAN_COLUMNS + ["NAICS_Title"]
LAKE_COLUMNS: list[str] = ENRICHED_COLUMNS + ["batch_id"]

# Default dimensions of the dashboard overview page.
OVERVIEW_DIMENSIONS: list[str] = [
    "BorrowerState",
    "LoanStatus",
    "RuralUrbanIndicator",
    "BusinessType",
    "NonProfit",
]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def text_struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """The same field names, every field as text: how a file is scanned before typing."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n, _ in fields])


LOAN_SCHEMA = struct_of(LOAN_FIELDS)
LOOKUP_SCHEMA = struct_of(LOOKUP_FIELDS)
LOAN_TEXT_SCHEMA = text_struct_of(LOAN_FIELDS)
LOOKUP_TEXT_SCHEMA = text_struct_of(LOOKUP_FIELDS)
