"""Schema of the keyed table that claims are upserted into."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimforge.functions.text import MONEY
from claimforge.operators.claims import CLAIM_KEY
from claimforge.sources.keyed import KeyedTable

# Data types of the non-string claim-level columns.
_VALUE_TYPES = {
    "clm_from_dt": "DATE",
    "clm_thru_dt": "DATE",
    "clm_pmt_amt": MONEY,
    "clm_tot_chrg_amt": MONEY,
    "clm_utlztn_day_cnt": "INT",
    "line_item_count": "BIGINT",
}


def claim_table(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    cluster_by: Sequence[str] = CLAIM_KEY,
) -> KeyedTable:
    """Return a claims table with ``fields``, line count, last modifying ``delivery`` and ``previous`` values."""
    key_ddl = ", ".join(f"{column} STRING" for column in CLAIM_KEY)
    values_ddl = ", ".join(
        f"{column} {_VALUE_TYPES.get(column, 'STRING')}"
        for column in (*fields, "line_item_count")
    )
    schema = StructType.fromDDL(
        f"{key_ddl}, {values_ddl}, delivery STRING, previous STRUCT<{values_ddl}>"
    )
    return KeyedTable(spark, path, CLAIM_KEY, schema, cluster_by)
