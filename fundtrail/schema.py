"""Column names and table schemas.

A *snapshot* is all rows for one fund on one pull date. A *position* is identified by ticker and name, either of
which may be null. A *bond* is a position where both are non-null, so it can be tracked across dates and funds.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SNAPSHOT_KEY = ["etf_code", "date_of_pull"]
POSITION_KEY = ["ticker", "name"]

# Stored column name -> header in the provider files.
TEXT_HEADERS = {
    "ticker": "Ticker",
    "name": "Name",
    "location": "Location",
    "sector": "Sector",
    "maturity": "Maturity",
}
NUMBER_HEADERS = {
    "weight_pct": "Weight (%)",
    "ytm_pct": "YTM (%)",
    "market_value": "Market Value",
    "notional_value": "Notional Value",
    "shares": "Shares",
    "price": "Price",
}
HEADERS = TEXT_HEADERS | NUMBER_HEADERS

VALUE_COLUMNS = list(HEADERS)


def raw(column: str) -> str:
    """Return the name of the raw column that holds the provider's unparsed text for `column`."""
    return f"raw_{column}"


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SNAPSHOT_FIELDS = {"etf_code": StringType(), "date_of_pull": DateType()}
_VALUE_FIELDS = dict.fromkeys(TEXT_HEADERS, StringType()) | dict.fromkeys(
    NUMBER_HEADERS, DoubleType()
)
_FUND_FIELDS = {
    "etf_code": StringType(),
    "name": StringType(),
    "url": StringType(),
    "header_row": IntegerType(),
}
_FAILURE_FIELDS = {
    "reason": StringType(),
    "cause": StringType(),
    "record_number": IntegerType(),
}

FUNDS = _table(**_FUND_FIELDS)
FUND_EDITS = _table(edit_id=LongType(), **_FUND_FIELDS, edited_at=TimestampType())

# Input schema for all analyses. `id` is unique and defines the row order within a snapshot.
HOLDINGS = _table(
    id=LongType(), **_SNAPSHOT_FIELDS, **_VALUE_FIELDS, created_at=TimestampType()
)
# Schema written by the store. `source_row` is the record's row number in its source file.
STORED_HOLDINGS = _table(
    id=LongType(),
    **_SNAPSHOT_FIELDS,
    source_row=IntegerType(),
    **_VALUE_FIELDS,
    created_at=TimestampType(),
)
SUPERSEDED_HOLDINGS = StructType([*HOLDINGS, StructField("file_id", LongType())])
RESTATEMENTS = _table(
    **_SNAPSHOT_FIELDS,
    file_id=LongType(),
    superseded_rows=LongType(),
    first_id=LongType(),
)

LANDED_FILES = _table(
    file_id=LongType(), **_SNAPSHOT_FIELDS, landed_at=TimestampType(), body=StringType()
)
QUARANTINED_FILES = StructType([*LANDED_FILES, *_table(**_FAILURE_FIELDS)])
RAW_RECORDS = _table(
    **_SNAPSHOT_FIELDS,
    source_row=IntegerType(),
    **{raw(c): StringType() for c in VALUE_COLUMNS},
)
INGEST_LOG = _table(
    run_id=LongType(),
    file_id=LongType(),
    **_SNAPSHOT_FIELDS,
    status=StringType(),
    **_FAILURE_FIELDS,
    num_rows=LongType(),
    rows_cut=LongType(),
    logged_at=TimestampType(),
)

RUN_REQUESTS = _table(
    run_id=LongType(), started_at=TimestampType(), etf_codes=ArrayType(StringType())
)
HOLDINGS_REQUESTS = _table(
    request_id=LongType(),
    etf_code=StringType(),
    wanted_date=DateType(),
    top_n=IntegerType(),
)
COMPARE_REQUESTS = _table(
    compare_id=LongType(), etf_code=StringType(), date1=DateType(), date2=DateType()
)
BOND_LOOKUPS = _table(
    lookup_id=LongType(), ticker=StringType(), name=StringType(), etf_code=StringType()
)

MONTHLY_REPORT = _table(
    etf_code=StringType(),
    month=DateType(),
    fund_name=StringType(),
    num_snapshots=LongType(),
    closing_date=DateType(),
    num_holdings=LongType(),
    total_market_value=DoubleType(),
    avg_ytm=DoubleType(),
    top_location=StringType(),
    ytm_change=DoubleType(),
)

POSITION_MASTER = _table(
    etf_code=StringType(),
    ticker=StringType(),
    name=StringType(),
    first_date=DateType(),
    last_date=DateType(),
    weight_pct=DoubleType(),
    ytm_pct=DoubleType(),
    price=DoubleType(),
    is_held=BooleanType(),
    last_id=LongType(),
)
