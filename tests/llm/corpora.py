"""Synthetic test texts and brute-force reference helpers."""

import random
from collections.abc import Callable, Iterable

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces  ",
    "tab\tand\r\nbreaks\n\n",
    "it's they're I'LL 'twas ''s 's'll",
    "<s>special</s> <|endoftext|> <unk>",
    "nul\x00 and \x1c\x1f controls\x85   ",
    "日本語のテキスト。한국어 Ελληνικά русский ١٢٣ ½ Ⅷ",
    "é ﬁ ▁mark▁ 👩‍👩‍👧 \U0010ffff",
    "12,345.67 $$$ ... 3rd",
    "x" * 5_000,
    "中文" * 2_000,
    " " * 3_000 + "end",
]


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    """Generate random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


def brute_force_components(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to a tuple of (smallest ID in its connected component, node degree)."""
    ids = sorted(ids)
    neighbours = {
        src: [dst for dst in ids if dst != src and has_edge(src, dst)] for src in ids
    }
    component_ids = {}
    for root in ids:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node_id: (component_ids[node_id], len(neighbours[node_id])) for node_id in ids
    }


def uses_python_udf(df) -> bool:
    """Return whether the DataFrame's physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
