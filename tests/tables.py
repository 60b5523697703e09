"""Builders for raw test tables. All patients, claims and corrupted values are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimforge import layout
from claimforge.functions.frames import with_claim_type
from claimforge.operators.claims import aggregate_claim_lines

HIGH_RISK_LABEL = "High Risk / Fraud Flag"


def make_string_table(rows: Iterable[Mapping], columns: Sequence[str]) -> pa.Table:
    """Build an Arrow table of string columns from ``rows``, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows), pa.schema(dict.fromkeys(columns, pa.string()))
    )


def _make_string_schema(columns: Sequence[str]) -> pa.Schema:
    return make_string_table([], columns).schema


SCHEMAS = {
    **{
        f"raw_{setting.name}": _make_string_schema(setting.columns)
        for setting in layout.ALL_SETTINGS
    },
    "raw_pde": _make_string_schema(layout.DRUG_EVENT_COLUMNS),
    "raw_beneficiary": _make_string_schema(layout.BENEFICIARY_COLUMNS).insert(
        1, pa.field("file_year", pa.int32())
    ),
    "raw_scored_claims": _make_string_schema(layout.SCORED_CLAIM_COLUMNS),
    "delivered_lines": pa.schema(
        {
            "delivery_id": pa.int64(),
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "line_text": pa.string(),
        }
    ),
}


def write_raw_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every raw table as Parquet; tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_claim_line(
    clm_id: str | None, bene_id: str | None = "P1", **overrides: str | None
) -> dict:
    """Build a raw claim line with valid defaults, then apply ``overrides``."""
    return {
        "bene_id": bene_id,
        "clm_id": clm_id,
        "clm_from_dt": "05-Jan-2020",
        **overrides,
    }


def make_raw_lines_df(
    spark: SparkSession,
    lines: Iterable[Mapping],
    setting: layout.CareSetting = layout.INPATIENT,
) -> DataFrame:
    """Build a DataFrame of raw claim lines for one care setting."""
    return with_claim_type(
        spark.createDataFrame(make_string_table(lines, setting.columns)),
        setting.claim_type,
    )


def make_claims_df(
    spark: SparkSession,
    lines: Iterable[Mapping],
    setting: layout.CareSetting = layout.INPATIENT,
) -> DataFrame:
    """Build a claim-level DataFrame by aggregating raw claim lines."""
    return aggregate_claim_lines(make_raw_lines_df(spark, lines, setting))


def make_delivered_lines(
    files: Mapping[tuple[int, str], Sequence[str]], step: int = 1
) -> list[dict]:
    """Build ``delivered_lines`` rows from files keyed by (delivery ID, file name)."""
    return [
        {
            "delivery_id": delivery_id,
            "file_name": name,
            "line_no": step * line_no,
            "line_text": text,
        }
        for (delivery_id, name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_deliveries(
    output_dir: Path, files: Mapping[tuple[object, str], Sequence[str]]
) -> str:
    """Write files keyed by (delivery ID, file name), with one subdirectory per delivery."""
    for (delivery_id, name), lines in files.items():
        path = output_dir / str(delivery_id) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(output_dir)


MISSING_VALUES = (None, "", " ", "NA", " NULL ")
EDGE_CASE_DATES = (
    "31-Feb-2020",
    "5-Foo-2020",
    "2020-1-5",
    "2020",
    "01-Jan-0000",
    "2020-01-05\n",
    "12-Mar-19",
    "1-jan-1999",
)
EDGE_CASE_NUMBERS = (
    "5.",
    ".5",
    "+7",
    "5e3",
    "-0.004",
    "0.005",
    "1e30",
    "NaN",
    "Infinity",
    "$5",
    "1,200",
    "5d",
    "\t5",
    "٣",
)
EDGE_CASE_TEXTS = (
    "na",
    "07",
    "7",
    " padded ",
    'say "hi", \\o/',
    "a|b",
    "two\nlines",
    "é",
    "e\u0301",
    "\uff5e",
    "😀",
    "#1",
)


class MessyTables:
    """Generate small raw tables with many key collisions, ties, and missing or malformed values, skewed so one patient has a third of the rows."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        """Generate rows for every raw table."""
        claim_tables = {
            f"raw_{setting.name}": self.claim_lines(
                setting, 400 if setting is layout.INPATIENT else 150
            )
            for setting in layout.ALL_SETTINGS
        }
        years = [2014, 2019, 2019, 2020, 2020, 2025, 2026]
        patients = self.rows(layout.BENEFICIARY_COLUMNS, 120)
        return claim_tables | {
            "raw_pde": self.rows(layout.DRUG_EVENT_COLUMNS, 900),
            "raw_beneficiary": [
                row | {"file_year": self.random.choice(years)} for row in patients
            ],
            "raw_scored_claims": self.rows(layout.SCORED_CLAIM_COLUMNS, 300),
            "delivered_lines": self.deliveries(),
        }

    def rows(self, columns: Sequence[str], num_rows: int) -> list[dict]:
        """Generate independent random rows and append duplicates of 10% of them."""
        rows = [
            {column: self.value(column) for column in columns} for _ in range(num_rows)
        ]
        return rows + self.random.sample(rows, num_rows // 10)

    def claim_lines(self, setting: layout.CareSetting, num_claims: int) -> list[dict]:
        """Generate shuffled claim lines, some of which conflict with other lines of the same claim."""
        lines = []
        for claim in self.rows(setting.columns, num_claims):
            for _ in range(self.random.choices([1, 2, 3, 40], [50, 30, 18, 2])[0]):
                changed_columns = self.random.sample(
                    setting.columns[2:], self.random.choice([0, 0, 2])
                )
                lines.append(
                    claim | {column: self.value(column) for column in changed_columns}
                )
        self.random.shuffle(lines)
        return lines

    def deliveries(self) -> list[dict]:
        """Generate ``delivered_lines`` rows with schema drift, malformed lines, and duplicate or near-duplicate files."""
        layouts = {
            f"{setting.name}.csv": setting.columns for setting in layout.ALL_SETTINGS
        }
        layouts |= {
            f"beneficiary_{year}.csv": layout.BENEFICIARY_COLUMNS
            for year in (2014, 2015, 2025)
        }
        layouts |= {"pde.csv": layout.DRUG_EVENT_COLUMNS, "SNF.csv": layout.SNF.columns}
        files = {
            (delivery_id, name): self.file(columns)
            for delivery_id in (1, 2)
            for name, columns in layouts.items()
        }
        header, first, second, *rest = files[1, "snf.csv"]
        edge_case_files = {
            (1, "snf-1.csv"): files[1, "snf.csv"],
            (1, "snf-2.csv"): [header, second, first, *rest],
            (2, "snf-1.csv"): files[1, "snf.csv"],
            (3, "dme.csv"): ["BENE_ID|CLM_ID"],
            (3, "hha.csv"): ["BENE_ID|CLM_PMT_AMT", "P1|5"],
        }
        return make_delivered_lines(files) + make_delivered_lines(
            edge_case_files, step=7
        )

    def file(self, columns: Sequence[str]) -> list[str]:
        """Generate the lines of one pipe-delimited delivery file."""
        names = [
            *self.random.sample(columns, len(columns) - 1),
            "src_sys_cd",
            columns[0],
        ]
        header_names = (
            self.random.choice([name.upper(), f" {name.title()} "]) for name in names
        )
        lines = [
            "|".join((self.value(name) or "").replace("\n", " ") for name in names)
            for _ in range(25)
        ]
        header = self.random.choice(["", "\ufeff"]) + "|".join(header_names)
        return [header, *lines, "", "  ", lines[0], lines[1][:20], f"{lines[2]}|"]

    def value(self, column: str) -> str | None:
        """Generate a raw value for a column: usually valid, sometimes missing, padded or an edge case."""
        draw = self.random.random()
        if draw < 0.06:
            return self.random.choice(MISSING_VALUES)
        valid_value, edge_cases = self._candidates(column)
        return (
            self.random.choice(edge_cases)
            if draw < 0.12
            else f" {valid_value}  " if draw < 0.15 else valid_value
        )

    def _candidates(self, column: str) -> tuple[str, Sequence[str]]:
        randrange = self.random.randrange
        choice = self.random.choice
        if column.endswith("_dt"):
            start_date = (
                date(2022, 9, 1) if column == "nch_wkly_proc_dt" else date(2019, 10, 1)
            )
            day = start_date + timedelta(randrange(240))
            return (
                choice(
                    [
                        day.isoformat(),
                        f"{day:%d-%b-%Y}",
                        f"{day.day}-{day:%b-%Y}".upper(),
                    ]
                ),
                EDGE_CASE_DATES,
            )
        if column.endswith("_amt"):
            return (
                choice(
                    [
                        "0",
                        "100.00",
                        "-100",
                        f"{randrange(10**6) / 100}",
                        f"{randrange(10**7) / 1000}",
                    ]
                ),
                EDGE_CASE_NUMBERS,
            )
        if column in (
            "clm_utlztn_day_cnt",
            "days_suply_num",
            "qty_dspnsd_num",
            "age_at_end_ref_yr",
        ):
            return (
                choice([f"{randrange(95)}", f"{randrange(30)}.9", "-3"]),
                EDGE_CASE_NUMBERS,
            )
        if column == "anomaly_severity":
            return f"{randrange(-40, 40) / 100}", EDGE_CASE_NUMBERS
        valid_values = {
            "bene_id": choice(["P0", f"P{randrange(40)}", f"P{randrange(40)}"]),
            "clm_id": f"-{randrange(600)}",
            "pde_id": f"E{randrange(600)}",
            "prvdr_num": choice(["H0", f"H{randrange(12)}", f"H{randrange(120)}"]),
            "clm_mdcr_non_pmt_rsn_cd": choice(["", "", f"D{randrange(7)}"]),
            "anomaly_score": choice(["1", "1", "-1", "-1.0"]),
            "risk_category": choice([HIGH_RISK_LABEL, "Normal Claim", "Normal Claim"]),
        }
        return valid_values.get(column, f"{randrange(3)}"), EDGE_CASE_TEXTS
