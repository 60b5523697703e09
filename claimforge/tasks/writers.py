"""Text writers: callables that generate a document from an appeal request."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

from claimforge.layout import HIGH_RISK
from claimforge.tasks.journal import Journal

ANALYSIS_HEADING = "ROOT CAUSE ANALYSIS"
LETTER_HEADING = "APPEAL LETTER"

PROMPT_COLUMNS = ("system_prompt", "user_prompt")
REQUEST_COLUMNS = (
    "claim_id",
    "provider_id",
    "denial_code",
    "billed_amount",
    *PROMPT_COLUMNS,
)

_DENIAL_ANALYSIS = """The claim record alone does not show what led to that decision. The billing team should:
1. Look up the payer's definition of this reason on the remittance advice.
2. Compare the billed codes, dates and amount with the medical record.
3. Confirm that coverage and any prior authorization were in force on the dates of service."""

_FLAG_ANALYSIS = """No denial code is on file. The flag means that the claim is statistically unusual, which is not \
evidence of an error or of fraud. The billing team should:
1. Compare the amount with what this provider usually receives for such a stay.
2. Check the billed length of stay against the admission and discharge records.
3. Look for lines that were billed twice or belong to another claim."""


class AppealRequest(NamedTuple):
    """The complete input to a text writer. It does not name the patient."""

    claim_id: str
    provider_id: str
    denial_code: str
    billed_amount: str
    system_prompt: str
    user_prompt: str
    model_name: str | None
    temperature: float


TextWriter = Callable[[AppealRequest], str]


def template_writer(request: AppealRequest) -> str:
    """Render the default offline template using only the request's fields, with placeholders for the rest."""
    analysis = _FLAG_ANALYSIS if request.denial_code == HIGH_RISK else _DENIAL_ANALYSIS
    return f"""{ANALYSIS_HEADING}

Claim {request.claim_id} of provider {request.provider_id}, for ${request.billed_amount}, was denied or held \
with the reason "{request.denial_code}".
{analysis}

{LETTER_HEADING}

To: [payer name and appeals address]
Re: Request to reconsider claim {request.claim_id}

Dear Appeals Department,

Provider {request.provider_id} asks you to reconsider claim {request.claim_id}, in the amount of \
${request.billed_amount}, which was not accepted for the reason "{request.denial_code}".

[Billing team: state the grounds for the appeal and list the records that are enclosed.]

Please review the claim together with these records and send us your decision in writing. Should you uphold \
it, please name the policy on which it rests and any information that is still needed.

Sincerely,
[name, title and contact details]
"""


@dataclass(frozen=True)
class ChatWriter:
    """A text writer that calls an LLM through a chat-completions endpoint.

    Attributes:
        key_variable: Name of the executor environment variable that holds the API key, if one is required.
            The key itself never appears in a query plan or log.
        attempts: Maximum number of attempts when the endpoint is busy or unreachable, with exponential backoff.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0
    attempts: int = 4
    first_pause_seconds: float = 1.0

    def __call__(self, request: AppealRequest) -> str:
        http_request = self._http_request(request)
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(http_request)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code != 429
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(http_request)

    def _http_request(self, request: AppealRequest) -> urllib.request.Request:
        if not request.model_name:
            raise ValueError("A chat endpoint needs a model name.")
        body = {
            "model": request.model_name,
            "temperature": request.temperature,
            "messages": [
                {"role": "system", "content": request.system_prompt},
                {"role": "user", "content": request.user_prompt},
            ],
        }
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        return http_request

    def _ask(self, http_request: urllib.request.Request) -> str:
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class Drafter:
    """A text writer and its configuration. Concurrency is limited to ``tasks * calls_per_task`` calls."""

    writer: TextWriter = template_writer
    model_name: str | None = None
    temperature: float = 0.3
    tasks: int | None = None
    calls_per_task: int = 1

    def draft_batches(
        self, batches: Iterator[pa.RecordBatch], journal_dir: str | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Append ``documentation`` and ``error`` columns to request batches; exactly one is null in each row.

        If ``journal_dir`` is set, each document is also written there as soon as it is generated.
        """
        with Journal(journal_dir) if journal_dir else nullcontext() as journal:

            def process_request(
                request: dict[str, str],
            ) -> tuple[str | None, str | None]:
                document, error = self._draft(
                    {column: request[column] for column in REQUEST_COLUMNS}
                )
                if journal and document:
                    metadata = {
                        column: value
                        for column, value in request.items()
                        if column not in PROMPT_COLUMNS
                    }
                    journal.record({**metadata, "documentation": document})
                return document, error

            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for batch in batches:
                    results = list(
                        (pool.map if self.calls_per_task > 1 else map)(
                            process_request, batch.to_pylist()
                        )
                    )
                    documents = pa.array(
                        [document for document, _ in results], pa.string()
                    )
                    errors = pa.array([error for _, error in results], pa.string())
                    yield batch.append_column("documentation", documents).append_column(
                        "error", errors
                    )

    def _draft(self, fields: dict[str, str]) -> tuple[str | None, str | None]:
        try:
            text = self.writer(
                AppealRequest(
                    **fields, model_name=self.model_name, temperature=self.temperature
                )
            )
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        return (
            (text, None)
            if isinstance(text, str) and text.strip()
            else (None, "The writer returned no text.")
        )
