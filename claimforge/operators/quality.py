"""Data quality reports for raw claim lines and aggregated claims."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from claimforge.functions.columns import alias_expressions
from claimforge.functions.frames import union_by_name
from claimforge.functions.measures import difference, sum_amount
from claimforge.layout import REPORTED_SETTINGS, CareSetting
from claimforge.operators.claims import CLAIM_KEY, SETTING_BIT, parse_claim_lines
from claimforge.operators.cleaning import CLAIM_LINE_RULES, clean_with_counts
from claimforge.operators.joins import join_lookup
from claimforge.workspace import materialize

# Fields that should have the same value on every line of a claim.
CONSISTENCY_FIELDS = (
    "prvdr_num",
    "clm_from_dt",
    "clm_thru_dt",
    "clm_pmt_amt",
    "clm_tot_chrg_amt",
    "clm_utlztn_day_cnt",
    "clm_mdcr_non_pmt_rsn_cd",
)

NEGATIVE_COUNTERS = {
    "negative_payments": "clm_pmt_amt",
    "negative_charges": "clm_tot_chrg_amt",
    "negative_other_payer": "nch_prmry_pyr_clm_pd_amt",
}


def cleaning_audit(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count dropped rows, clipped negative amounts and duplicates for each claim file.

    A negative-amount count is null if the file lacks that column.
    """

    def audit_table(setting: str, raw_df: DataFrame) -> DataFrame:
        cleaned = clean_with_counts(raw_df, CLAIM_LINE_RULES)
        negative_counts = {
            name: cleaned.negatives.get(c, "bigint(NULL)")
            for name, c in NEGATIVE_COUNTERS.items()
        }
        return cleaned.rows.agg(
            *alias_expressions(
                setting=f"'{setting}'",
                rows_in=cleaned.counters["rows_in"],
                missing_id_rows=cleaned.counters["dropped_rows"],
                **negative_counts,
                duplicate_rows=cleaned.counters["duplicate_rows"],
                rows_out=cleaned.counters["rows_out"],
            )
        )

    return union_by_name(
        audit_table(setting, raw_df) for setting, raw_df in raw_tables.items()
    )


def reused_claim_ids(claims: DataFrame) -> DataFrame:
    """Find claim IDs that are reused across patients or care settings."""
    agg_columns = alias_expressions(
        claims="count(*)",
        patients="count(DISTINCT bene_id)",
        settings=f"bigint(bit_count(bit_or({SETTING_BIT})))",
        total_payment=sum_amount("clm_pmt_amt"),
    )
    return claims.groupBy("clm_id").agg(*agg_columns).filter("claims > 1")


def claim_line_conflicts(
    lines: DataFrame, fields: Sequence[str] = CONSISTENCY_FIELDS
) -> DataFrame:
    """Return one row per claim and field with conflicting non-null values across the parsed lines.

    Lines are first deduplicated on the claim key and ``fields``. Nearly all claims have a single variant, so only
    the few with multiple variants are unpivoted and compared by field.
    """
    variants = materialize(
        parse_claim_lines(lines)
        .groupBy(*CLAIM_KEY, *fields)
        .agg(*alias_expressions(lines="count(*)"))
    )
    # Wrap the join key in a struct so that claims with a null patient ID still match.
    variants = variants.selectExpr(
        f"struct({', '.join(CLAIM_KEY)}) AS claim", "lines", *fields
    )
    conflict_candidates = (
        variants.groupBy("claim")
        .agg(*alias_expressions(variants="count(*)", line_item_count="sum(lines)"))
        .filter("variants > 1")
    )
    return (
        join_lookup(variants, conflict_candidates, ["claim"], "inner")
        .selectExpr(
            "claim.*",
            "line_item_count",
            *(f"string({field}) AS {field}" for field in fields),
        )
        .unpivot([*CLAIM_KEY, "line_item_count"], list(fields), "field", "value")
        .groupBy(*CLAIM_KEY, "field")
        .agg(
            *alias_expressions(
                distinct_values="count(DISTINCT value)",
                line_item_count="max(line_item_count)",
            )
        )
        .filter("distinct_values > 1")
    )


def line_overcount_audit(lines: DataFrame) -> DataFrame:
    """Calculate how much summing payments over raw lines would overstate spending in each care setting."""
    by_claim = parse_claim_lines(lines).groupBy(*CLAIM_KEY)
    claims = by_claim.agg(
        *alias_expressions(
            lines="count(*)", on_lines="sum(clm_pmt_amt)", payment="max(clm_pmt_amt)"
        )
    )
    return claims.groupBy("claim_type").agg(
        *alias_expressions(
            kept_lines="sum(lines)",
            claims="count(*)",
            line_payment=sum_amount("on_lines"),
            claim_payment=sum_amount("payment"),
            overcount=difference(sum_amount("on_lines"), sum_amount("payment")),
            negative_claims="count_if(payment < 0)",
        )
    )


def evaluate_checks(rows: DataFrame, **count_exprs: str) -> DataFrame:
    """Evaluate count expressions in one pass and return them as ``check_name`` and ``value`` rows."""
    agg_columns = alias_expressions(
        **{name: f"coalesce({expr}, 0)" for name, expr in count_exprs.items()}
    )
    return rows.agg(*agg_columns).unpivot([], list(count_exprs), "check_name", "value")


def counts_per_setting(
    name_template: str,
    count_expr: str,
    settings: Sequence[CareSetting] = REPORTED_SETTINGS,
) -> dict[str, str]:
    """Build a filtered ``count_expr`` per care setting, keyed by ``name_template`` formatted with the setting name."""
    return {
        name_template.format(
            s.name
        ): f"{count_expr} FILTER (WHERE claim_type = '{s.claim_type}')"
        for s in settings
    }


def row_count_reconciliation(
    lines: DataFrame, claims: DataFrame, drug_events: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count raw lines and claims per setting, drug events and patient rows to check that no filter emptied a table."""
    return union_by_name(
        [
            evaluate_checks(lines, **counts_per_setting("raw_{}_rows", "count(*)")),
            evaluate_checks(
                claims, **counts_per_setting("clean_{}_claims", "count(*)")
            ),
            evaluate_checks(drug_events, clean_pde_events="count(*)"),
            evaluate_checks(snapshots, clean_beneficiary_year_rows="count(*)"),
        ]
    )


def null_payment_check(claims: DataFrame) -> DataFrame:
    """Count claims per care setting with no parsable payment on any line. These add nothing to reported totals."""
    return evaluate_checks(
        claims, **counts_per_setting("{}_null_pmt_amt", "count_if(clm_pmt_amt IS NULL)")
    )
