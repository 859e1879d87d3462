"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "  leading and trailing   ",
    "ÉCOLE İstanbul ΟΔΟΣ é ́x straße 😀 漢字かな nbsp sep\u0085nel",
    "nul\x00byte \x1c \x7f ▁marks▁ ▁▁ <s> </s> <unk> <0x0A> <|endoftext|> x<|startoftext|>y it's 12.50",
    "crlf line;\r\nsecond line\r\n\r\n" + " " * 41 + "indented",
]


def random_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    rng = random.Random(seed)
    parts = []
    for i in range(1, num_words + 1):
        word = "".join(rng.choices("aeioulnrstdhm", k=rng.randint(2, 9)))
        parts.append(word.capitalize() + "." if rng.random() < 0.1 else word)
        parts.append("\n" if words_per_line and i % words_per_line == 0 else " ")
    return "".join(parts[:-1])


def make_documents(spark, rows, **constants):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows, plus constant columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    ids, texts, languages, sources = zip(*padded_rows) if padded_rows else [()] * 4
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    columns |= {
        name: pa.array([value] * len(ids), pa.string())
        for name, value in constants.items()
    }
    return spark.createDataFrame(pa.table(columns))


def make_colliding_columns(*names: str) -> dict[str, str]:
    """Return extra columns whose names collide with the operators' internal columns."""
    return dict.fromkeys(
        ["record", "row_key", "count", "name", "_part", "_share", "odd.name", *names],
        "mine",
    )


def extra_columns_preserved(rows, extra_columns: dict[str, str]) -> bool:
    return all(
        row[name] == value for row in rows for name, value in extra_columns.items()
    )


def connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in parent}
