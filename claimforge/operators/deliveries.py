"""Parse delivered pipe-delimited files using each file's own header.

The input has one row per text line: ``delivery_id``, ``file_name``, ``line_no`` and ``line_text``. The line with
the lowest ``line_no`` is the file's header. Fields are not quoted. Only headers are aggregated per file; data
lines are parsed in parallel across partitions, so a single large file is not a bottleneck.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge import layout
from claimforge.functions.columns import sql_literal, alias_expressions, quoted
from claimforge.functions.fields import (
    extract_fields,
    has_text,
    parse_header_names,
    has_extra_fields,
)
from claimforge.operators.cleaning import BENEFICIARY_RULES, clean
from claimforge.operators.joins import join_lookup
from claimforge.operators.ordering import with_running_totals
from claimforge.workspace import materialize, materialize_with_count

FILE_KEY = ["delivery_id", "file_name"]
FILE_YEAR = r"int(regexp_substr(file_name, r'\d+'))"

# Maps each expected file name to its required ID column.
EXPECTED_FILES = {
    **{f"{setting.name}.csv": "clm_id" for setting in layout.ALL_SETTINGS},
    f"{layout.DRUG_EVENTS}.csv": "pde_id",
    **{
        f"{layout.beneficiary_file(year)}.csv": "bene_id"
        for year in layout.BENEFICIARY_YEARS
    },
}
# Maximum number of header fields. A wider first line indicates a file with missing line breaks.
WIDEST_HEADER = 2_000
# For broadcast size estimates, this many column positions count as one extra row of a narrow lookup table.
POSITIONS_PER_ROW = 16

CLAIM_FILE_COLUMNS = (
    "bene_id",
    "clm_id",
    "prvdr_num",
    "carr_num",
    "clm_from_dt",
    "clm_thru_dt",
    "clm_pmt_amt",
    "clm_tot_chrg_amt",
    "clm_mdcr_non_pmt_rsn_cd",
    "line_num",
    "line_note",
)
BENEFICIARY_FILE_COLUMNS = (*layout.BENEFICIARY_COLUMNS, "src_sys_cd")


@dataclass(frozen=True)
class DeliveredFiles:
    """The raw lines of delivered files and their parsed headers.

    Attributes:
        headers: One materialized row per file, with the header's line number (``header_no``), its lowercase column
            ``names``, and a ``status``: ``ignored`` if the file name is unexpected, ``invalid`` if the header lacks
            the ID column or is malformed, and ``loaded`` otherwise.
        file_count: An upper bound on the number of rows in ``headers``.
    """

    lines: DataFrame
    headers: DataFrame
    file_count: int

    @classmethod
    def of(cls, lines: DataFrame) -> "DeliveredFiles":
        """Parse and validate the header of every file in ``lines``."""
        header_names = parse_header_names("min_by(line_text, line_no)")
        headers = lines.groupBy(FILE_KEY).agg(
            *alias_expressions(header_no="min(line_no)", names=header_names)
        )
        when_clauses = " ".join(
            f"WHEN '{name}' THEN '{column}'" for name, column in EXPECTED_FILES.items()
        )
        is_valid = (
            f"array_contains(names, id_column) AND size(names) <= {WIDEST_HEADER}"
        )
        status = f"CASE WHEN id_column IS NULL THEN 'ignored' WHEN {is_valid} THEN 'loaded' ELSE 'invalid' END"
        validated_df = headers.selectExpr(
            "*",
            f"CASE file_name {when_clauses} END AS id_column",
            f"{status} AS status",
        )
        return cls(lines, *materialize_with_count(validated_df.drop("id_column")))

    def loaded(self) -> "DeliveredFiles":
        """Filter to files with an expected name and a valid header."""
        return replace(self, headers=self.headers.filter("status = 'loaded'"))

    def of_inputs(self, *names: str) -> "DeliveredFiles":
        """Filter to the named inputs. Requires the ``input_name`` column added by :func:`with_input_name`."""
        input_lines = self.lines.filter(F.col("input_name").isin(*names))
        return replace(
            self, lines=input_lines, headers=filter_by_file_names(self.headers, names)
        )

    def data_lines(self, *header_exprs: str, positions: int = 0) -> DataFrame:
        """Return non-blank data lines, flagging those with more fields than their header as ``overlong``.

        ``header_exprs`` are evaluated on the headers and added to each line. ``positions`` is the total number
        of column positions they contain, which is used to estimate the broadcast size.
        """
        header_df = self.headers.selectExpr(
            *FILE_KEY, "header_no", "size(names) AS width", *header_exprs
        )
        return (
            join_lookup(
                self.lines,
                header_df,
                FILE_KEY,
                "inner",
                self.file_count * (1 + positions // POSITIONS_PER_ROW),
            )
            .filter(f"line_no > header_no AND {has_text('line_text')}")
            .withColumn("overlong", F.expr(has_extra_fields("line_text", "width")))
        )

    def rows(self, columns: Sequence[str], *extra_columns: str) -> DataFrame:
        """Parse each valid line into string ``columns``, preceded by the file key and ``extra_columns``.

        ``extra_columns`` are passed through from the lines or headers. Empty fields, missing trailing fields and
        columns absent from a file are null. If a header has duplicate names, the first occurrence is used.
        """
        positions = ", ".join(
            f"int(array_position(names, {sql_literal(column)})) - 1"
            for column in columns
        )
        header_columns = (
            column for column in extra_columns if column in self.headers.columns
        )
        lines = self.data_lines(
            f"array({positions}) AS positions", *header_columns, positions=len(columns)
        )
        index_exprs = [f"positions[{i}]" for i in range(len(columns))]
        return extract_fields(
            lines.filter("NOT overlong"), [*FILE_KEY, *extra_columns], index_exprs
        ).toDF(*FILE_KEY, *extra_columns, *columns)

    def report(self) -> DataFrame:
        """Per file its status and target table, its sound and overlong lines, and a ``checksum`` of its content."""
        hash_sum = "sum(CAST(xxhash64(header_hash, line_text) AS DECIMAL(20,0)))"
        lines = self.loaded().data_lines("xxhash64(names) AS header_hash")
        file_stats = lines.groupBy(FILE_KEY).agg(
            *alias_expressions(
                loaded="count_if(NOT overlong)",
                rejected="count_if(overlong)",
                checksum=f"xxhash64({hash_sum})",
            )
        )
        return self.headers.join(file_stats, FILE_KEY, "left").selectExpr(
            *FILE_KEY,
            "status",
            "IF(status = 'loaded', concat('raw_', substring_index(file_name, '.', 1)), NULL) AS target_table",
            "coalesce(loaded, 0) AS loaded_rows",
            "coalesce(rejected, 0) AS rejected_lines",
            "checksum",
        )


def with_input_name(lines: DataFrame) -> DataFrame:
    """Add ``input_name``: the file name without ``.csv`` for expected files, and ``other`` for the rest."""
    input_name = F.when(
        F.col("file_name").isin(*EXPECTED_FILES), F.substring_index("file_name", ".", 1)
    )
    return lines.withColumn("input_name", input_name.otherwise("other"))


def filter_by_file_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Filter to rows whose ``file_name`` exactly matches one of ``names`` plus ``.csv``."""
    return df.filter(F.col("file_name").isin([f"{name}.csv" for name in names]))


def parse_claim_files(
    lines: DataFrame, columns: Sequence[str] = CLAIM_FILE_COLUMNS
) -> DataFrame:
    """Parse all claim files into one DataFrame of string columns, with ``delivery_id`` and ``setting``."""
    claim_files = DeliveredFiles.of(
        filter_by_file_names(lines, (setting.name for setting in layout.ALL_SETTINGS))
    )
    return claim_files.rows(columns).selectExpr(
        "delivery_id",
        "substring_index(file_name, '.', 1) AS setting",
        *map(quoted, columns),
    )


def parse_beneficiary_files(
    lines: DataFrame,
    columns: Sequence[str] = BENEFICIARY_FILE_COLUMNS,
    years: range = layout.BENEFICIARY_YEARS,
) -> DataFrame:
    """Parse, clean and deduplicate each yearly beneficiary file, with ``delivery_id`` and ``ref_year``."""
    yearly_files = DeliveredFiles.of(
        filter_by_file_names(lines, map(layout.beneficiary_file, years))
    )
    parsed_df = yearly_files.rows(columns).selectExpr(
        "delivery_id", f"{FILE_YEAR} AS ref_year", *map(quoted, columns)
    )
    return clean(parsed_df, BENEFICIARY_RULES)


def duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Return every file with its ``line_count``, setting ``copy_of`` for duplicates within a delivery.

    Among files with the same lines in the same order, the one with the shortest name is the original, with ties
    broken lexicographically. An order-independent checksum rules out nearly all files without a sort; only the
    remaining candidates get an order-sensitive digest.
    """
    file_stats = materialize(
        lines.groupBy(FILE_KEY).agg(
            *alias_expressions(
                line_count="count(*)", checksum="bit_xor(xxhash64(line_text))"
            )
        )
    )
    checksum_key = ["delivery_id", "line_count", "checksum"]
    duplicate_checksums = file_stats.groupBy(checksum_key).count().filter("count > 1")
    candidate_files = join_lookup(
        file_stats, duplicate_checksums, checksum_key, "inner"
    ).select(FILE_KEY)

    digests = materialize(
        _compute_file_digests(join_lookup(lines, candidate_files, FILE_KEY, "inner"))
    )
    digest_key = ["delivery_id", "digest"]
    originals = digests.groupBy(digest_key).agg(
        *alias_expressions(
            copy_of="min(struct(length(file_name), file_name)).file_name"
        )
    )
    duplicates = join_lookup(digests, originals, digest_key).filter(
        "file_name <> copy_of"
    )
    return file_stats.join(duplicates, FILE_KEY, "left").select(
        *FILE_KEY, "line_count", "copy_of"
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 240-bit digest per file from each line's SHA-256 hash and position."""
    line_hashes = lines.selectExpr(
        *FILE_KEY, "line_no", "sha2(line_text, 256) AS line_hash"
    )
    numbered_hashes = with_running_totals(
        line_hashes, FILE_KEY, ["line_no"], {"position": "1"}
    )
    positional_hashes = numbered_hashes.selectExpr(
        *FILE_KEY, "sha2(concat(line_hash, position), 256) AS hash"
    )
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substr(hash, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    return positional_hashes.groupBy(FILE_KEY).agg(
        *alias_expressions(digest=f"array({xor_exprs})")
    )
