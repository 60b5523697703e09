"""Run a text writer over a DataFrame of appeal requests and persist the responses."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimforge.appeals.requests import CLAIM_FACTS
from claimforge.functions.columns import null_safe_join_condition
from claimforge.sources import files
from claimforge.sources.keyed import KeyedTable
from claimforge.tasks.writers import (
    ANALYSIS_HEADING,
    LETTER_HEADING,
    PROMPT_COLUMNS,
    ChatWriter,
    Drafter,
)
from claimforge.workspace import materialize_with_count

log = logging.getLogger(__name__)

ENDPOINT_CONF = "spark.claimforge.appeals.endpoint"
MODEL_CONF = "spark.claimforge.appeals.model"
API_KEY_ENV_VAR_CONF = "spark.claimforge.appeals.keyVariable"

_RESPONSE_FIELDS = [
    StructField("documentation", StringType()),
    StructField("error", StringType()),
]


def get_configured_drafter(spark: SparkSession) -> Drafter:
    """Return a drafter for the LLM endpoint in the Spark config, falling back to the offline template writer."""
    endpoint = spark.conf.get(ENDPOINT_CONF, None)
    if endpoint is None:
        log.warning(
            "%s is not set; appeals are drafted from the offline template.",
            ENDPOINT_CONF,
        )
        return Drafter()
    writer = ChatWriter(endpoint, spark.conf.get(API_KEY_ENV_VAR_CONF, None))
    return Drafter(writer, model_name=spark.conf.get(MODEL_CONF, None))


def draft_documents(
    requests_df: DataFrame, drafter: Drafter = Drafter(), journal_dir: str | None = None
) -> DataFrame:
    """Replace each request's prompts with the generated ``documentation`` or the ``error`` raised by the writer.

    Every action on the result calls the writer again, so write or materialize it before reusing it.
    """
    num_partitions = (
        drafter.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
    )
    output_schema = StructType([*requests_df.schema, *_RESPONSE_FIELDS])
    draft_partition = partial(drafter.draft_batches, journal_dir=journal_dir)
    return (
        requests_df.repartition(num_partitions)
        .mapInArrow(draft_partition, output_schema)
        .drop(*PROMPT_COLUMNS)
    )


def add_omissions(drafts_df: DataFrame) -> DataFrame:
    """Add ``omissions``: the headings and claim facts missing from each document, or null if none."""
    heading_args = {
        heading: f"upper(documentation), '{heading}'"
        for heading in (ANALYSIS_HEADING, LETTER_HEADING)
    }
    fact_args = {fact: f"documentation, {fact}" for fact in CLAIM_FACTS}
    omission_exprs = ", ".join(
        f"IF(contains({args}), NULL, '{name}')"
        for name, args in (heading_args | fact_args).items()
    )
    return drafts_df.withColumn(
        "omissions", F.expr(f"nullif(concat_ws(', ', {omission_exprs}), '')")
    )


@dataclass(frozen=True)
class AppealStore:
    """A keyed table that stores each claim's appeal document, or its latest error if drafting failed."""

    spark: SparkSession
    path: str
    key: Sequence[str]

    @property
    def _table(self) -> KeyedTable:
        columns = dict.fromkeys([*self.key, *CLAIM_FACTS])
        schema = StructType(
            [
                *(StructField(column, StringType()) for column in columns),
                *_RESPONSE_FIELDS,
            ]
        )
        return KeyedTable(self.spark, self.path, self.key, schema)

    def documents(self) -> DataFrame:
        """Return one row per claim that has a document."""
        return self._table.read().filter("error IS NULL").drop("error")

    def failures(self) -> DataFrame:
        """Return one row per claim whose latest attempt failed."""
        return self._table.read().filter("error IS NOT NULL").drop("documentation")

    def draft_missing(
        self, requests_df: DataFrame, drafter: Drafter = Drafter()
    ) -> int:
        """Draft and upsert documents for requests that have none stored, and return the number attempted.

        Tasks write each document to the run's journal as it arrives. Journals from interrupted runs are
        replayed first, so an interruption loses only in-flight calls.
        """
        table = self._table
        journal_root = files.qualify_path(self.spark, f"{self.path}/journals")
        for run_id in files.list_names_descending(self.spark, journal_root, "*"):
            if not table.has(run_id):
                journal_df = self.spark.read.json(
                    f"{journal_root}/{run_id}", table.schema, mode="DROPMALFORMED"
                )
                table.upsert(
                    journal_df.filter("documentation IS NOT NULL").dropDuplicates(
                        list(self.key)
                    ),
                    run_id,
                )
        if table.exists():
            completed_df = self.documents().alias("done")
            requests_df = requests_df.alias("asked").join(
                completed_df,
                null_safe_join_condition("asked", "done", self.key),
                "anti",
            )
        pending_df, pending_count = materialize_with_count(requests_df)
        if pending_count:
            run_id = uuid.uuid4().hex
            table.upsert(
                draft_documents(pending_df, drafter, f"{journal_root}/{run_id}"), run_id
            )
        return pending_count
