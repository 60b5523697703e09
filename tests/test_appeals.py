"""Tests for appeal requests, writers and jobs. The endpoint, API key and model responses are fake."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from pathlib import Path

import pytest

from claimforge.appeals import AppealRequest, ChatWriter, Drafter, drafting
from claimforge.appeals.requests import CLAIM_FACTS, build_appeal_requests
from claimforge.jobs.appeals import run_appeal_batch, run_denied_claim_appeals
from claimforge.plans import appeals, inputs
from claimforge.session import session_config
from tests.compare import assert_same_rows
from tests.tables import (
    HIGH_RISK_LABEL,
    make_claims_df,
    make_claim_line,
    write_raw_tables,
)

REQUEST = AppealRequest(
    "C1", "H1", "D1", "5.00", "system text", "user text", "test-model", 0.3
)


def make_recording_writer(call_log: Path, failing: tuple[str, ...] = ()):
    """Return a writer that records each call in ``call_log`` and raises for claim IDs in ``failing``."""

    def write(request: AppealRequest) -> str:
        with call_log.open("a") as log_file:
            log_file.write(f"{request.claim_id}\n")
        if request.claim_id in failing:
            raise TimeoutError("no answer")
        return (
            f"{request.model_name} at {request.temperature} on {request.billed_amount}"
        )

    return write


def assert_contains_claim_details(document) -> None:
    required_texts = [
        "ROOT CAUSE ANALYSIS",
        "APPEAL LETTER",
        *(document[field] for field in CLAIM_FACTS),
    ]
    assert all(text in document.documentation for text in required_texts)


def test_builds_request_per_flagged_or_denied_row_without_patient_data(
    spark, messy_dir
):
    expected = [
        (
            row.clm_id or "UNKNOWN",
            row.prvdr_num or "UNKNOWN",
            row.clm_mdcr_non_pmt_rsn_cd or row.risk_category or "UNSPECIFIED",
            f"{row.clm_pmt_amt:,.2f}",
        )
        for row in inputs.scored_claims(spark, messy_dir).collect()
        if row.risk_category == HIGH_RISK_LABEL
        or row.anomaly_score == -1
        or row.clm_mdcr_non_pmt_rsn_cd
    ]
    requests = appeals.appeal_requests(spark, messy_dir)
    assert_same_rows(requests.select(*CLAIM_FACTS), expected)
    for request in requests.collect():
        assert all(request[field] in request.user_prompt for field in CLAIM_FACTS)
        assert "P0" not in request.user_prompt


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_drafts_one_document_per_denied_claim(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    denied = inputs.facility_claims(spark, raw_dir).dropna(
        subset="clm_mdcr_non_pmt_rsn_cd"
    )
    documents = appeals.denied_claim_appeals(spark, raw_dir)
    assert_same_rows(
        documents.drop("documentation"),
        [
            (
                *claim[:3],
                claim.prvdr_num or "UNKNOWN",
                claim.clm_mdcr_non_pmt_rsn_cd,
                f"{claim.clm_pmt_amt or 0:,.2f}",
            )
            for claim in denied.collect()
        ],
    )
    for document in documents.collect():
        assert_contains_claim_details(document)


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_flagged_claims_get_letters_and_batch_selects_five_most_severe(
    spark, request, folder
):
    raw_dir = request.getfixturevalue(folder)
    scored = inputs.scored_claims(spark, raw_dir).collect()
    flagged = [
        row for row in scored if row.risk_category == HIGH_RISK_LABEL and row.clm_id
    ]
    by_severity = sorted(
        (row.anomaly_severity is None, row.anomaly_severity, row.clm_id)
        for row in flagged
    )
    claim_ids = list(dict.fromkeys(claim_id for *_, claim_id in by_severity))

    letters = appeals.appeal_letter_drafting(spark, raw_dir).collect()
    batch = appeals.appeal_batch_job(spark, raw_dir).collect()

    assert sorted(letter.claim_id for letter in letters) == sorted(claim_ids)
    assert all(
        (letter.error, letter.omissions, letter.written_by) == (None, None, "template")
        for letter in letters
    )
    assert sorted(document.claim_id for document in batch) == sorted(claim_ids[:5])
    for document in [*letters, *batch]:
        assert_contains_claim_details(document)


def test_batch_calls_writer_once_per_claim_and_does_not_replace_failed_claims(
    spark, tmp_path
):
    scored_path = tmp_path / "scores.csv"
    call_log = tmp_path / "calls"
    rows = [
        ("a/1", -0.9, 1234.5),
        ("a/1", -0.8, 2),
        ("B", -0.7, 3),
        ("C", -0.6, -12),
        ("D", -0.5, 5),
    ]
    scored_path.write_text(
        "CLM_ID,anomaly_severity,CLM_PMT_AMT,RISK_CATEGORY\n"
        + "".join(
            f"{claim},{severity},{amount},{HIGH_RISK_LABEL}\n"
            for claim, severity, amount in rows
        )
    )
    drafter = Drafter(
        make_recording_writer(call_log, failing=("B",)),
        model_name="test-model",
        temperature=0.5,
    )

    result = run_appeal_batch(
        spark, str(scored_path), str(tmp_path / "out"), limit=3, drafter=drafter
    )

    outputs = result.written
    assert result.failed_claims == 1 and not result.failed
    assert sorted(call_log.read_text().split()) == ["B", "C", "a/1"]
    assert_same_rows(
        outputs["appeals"].read(spark).select("claim_id", "documentation"),
        [
            ("a/1", "test-model at 0.5 on 1,234.50"),
            ("C", "test-model at 0.5 on -12.00"),
        ],
    )
    failures = outputs["failed_appeals"].read(spark)
    assert_same_rows(
        failures.select("claim_id", "error"), [("B", "TimeoutError: no answer")]
    )
    (letter,) = (tmp_path / "out/letters/claim_id=C").glob("*.txt")
    assert letter.read_text() == "test-model at 0.5 on -12.00\n"


def test_batch_counts_all_failures_and_handles_path_unsafe_claim_ids(spark, tmp_path):
    unsafe_ids = ["é" * 25, "x" * 300, "x" * 299 + "y", "../up"]
    failing_ids = [f"R{n}" for n in range(30)]
    path = tmp_path / "scores.csv"
    path.write_text(
        "clm_id,risk_category\n"
        + "".join(f"{claim},{HIGH_RISK_LABEL}\n" for claim in unsafe_ids + failing_ids)
    )
    drafter = Drafter(
        lambda request: "" if request.claim_id in failing_ids else request.claim_id
    )

    result = run_appeal_batch(
        spark, str(path), str(tmp_path / "out"), limit=40, drafter=drafter
    )

    assert (
        result.failed_claims
        == result.written["failed_appeals"].read(spark).count()
        == 30
    )
    assert sorted(
        file.read_text().strip() for file in tmp_path.glob("out/letters/*/*.txt")
    ) == sorted(unsafe_ids)


def test_interrupted_run_resumes_without_repeating_completed_requests(spark, tmp_path):
    claim_ids = [f"C{n}" for n in range(200)]
    lines = [
        make_claim_line(claim_id, bene_id=None, clm_mdcr_non_pmt_rsn_cd="D1")
        for claim_id in claim_ids
    ]
    raw_dir = write_raw_tables(tmp_path / "raw", raw_snf=lines)
    call_log = tmp_path / "calls"
    recording_writer = make_recording_writer(call_log)

    def run(writer, **settings):
        return run_denied_claim_appeals(
            spark, raw_dir, str(tmp_path / "the store"), Drafter(writer, **settings)
        )

    def crashing_writer(request: AppealRequest) -> str:
        if call_log.exists() and len(call_log.read_text().split()) >= 190:
            raise SystemExit
        return recording_writer(request)

    with pytest.raises(Exception, match="SystemExit"):
        run(crashing_writer)
    failing_id = min(set(claim_ids) - set(call_log.read_text().split()))
    failures = run(
        make_recording_writer(call_log, failing=(failing_id,)), calls_per_task=2
    ).failures()
    assert_same_rows(failures.select("claim_id"), [(failing_id,)])
    store = run(recording_writer)

    assert Counter(call_log.read_text().split()) == Counter([*claim_ids, failing_id])
    assert sorted(
        document.claim_id for document in store.documents().collect()
    ) == sorted(claim_ids)
    assert store.failures().isEmpty()


def test_omissions_list_missing_sections_and_claim_fields(spark):
    requests = build_appeal_requests(
        make_claims_df(spark, [make_claim_line("C1", prvdr_num="H1", clm_pmt_amt="5")])
    )
    drafter = Drafter(
        lambda request: f"Appeal letter on {request.claim_id} of {request.provider_id}",
        tasks=1,
    )
    documents = drafting.add_omissions(drafting.draft_documents(requests, drafter))
    assert (
        documents.first().omissions == "ROOT CAUSE ANALYSIS, denial_code, billed_amount"
    )


def test_drafter_uses_endpoint_and_model_from_session_config(spark):
    url = "https://model.invalid/chat"
    with session_config(
        spark, {drafting.ENDPOINT_CONF: url, drafting.MODEL_CONF: "test-model"}
    ):
        assert drafting.get_configured_drafter(spark) == Drafter(
            ChatWriter(url), "test-model"
        )


@pytest.fixture
def endpoint(monkeypatch):
    """Mock ``urlopen`` to fail with each HTTP status in ``statuses``, then succeed."""
    statuses, calls = [], []

    def fake_urlopen(request, timeout):
        calls.append(request)
        if statuses:
            raise urllib.error.HTTPError(
                request.full_url, statuses.pop(0), "refused", {}, None
            )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "a letter"}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("TEST_MODEL_KEY", "made-up-key")
    return (
        ChatWriter(
            "https://model.invalid/chat", "TEST_MODEL_KEY", first_pause_seconds=0
        ),
        statuses,
        calls,
    )


def test_chat_writer_retries_transient_errors(endpoint):
    writer, statuses, calls = endpoint
    statuses += [429, 503]
    assert writer(REQUEST) == "a letter"
    assert calls[2].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(calls[2].data) == {
        "model": "test-model",
        "temperature": 0.3,
        "messages": [
            {"role": "system", "content": "system text"},
            {"role": "user", "content": "user text"},
        ],
    }


@pytest.mark.parametrize(("status", "tries"), [(401, 1), (503, 4)])
def test_chat_writer_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, status, tries
):
    writer, statuses, calls = endpoint
    statuses += [status] * 10
    with pytest.raises(urllib.error.HTTPError):
        writer(REQUEST)
    assert len(calls) == tries
