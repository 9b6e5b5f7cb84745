"""Small test corpora. All languages and texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.sources.inputs import literal_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Column names that operators also use internally.
CONFLICTING_COLUMNS = [
    "row_key",
    "key",
    "document",
    "origin",
    "size",
    "kept",
    "spans",
    "score",
    "block",
    "count",
    "rate",
    "row",
]

LANGUAGES = {
    "aa": (
        "the of and to in is".split(),
        "th er on an re he ed nd ha at en es or ti".split(),
    ),
    "bb": (
        "der die und das ist zu".split(),
        "sch ein ung keit ge ver ü ö ß ach pf tz lich ie".split(),
    ),
    "cc": (
        "и в не на что он".split(),
        "ко ва ни ст ро по ль ен ра ли ть ка ов ре".split(),
    ),
}


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate sentences and lines of synthetic words. The output is deterministic for a given seed."""
    rng, (stopwords, syllables) = random.Random(f"{seed} {lang}"), LANGUAGES[lang]
    parts, separator = [], ". "
    for _ in range(num_words):
        word = (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        parts.append(word.capitalize() if "." in separator else word)
        parts.append(
            separator := rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        )
    return "".join(parts[:-1]) + "."


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), words_of(text)
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"x{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    documents_df = literal_rows(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return documents_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    ).coalesce(num_partitions)


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "aa", "web"),
    (9003, " \t\n\v\f\r ", "aa", None),
    (9004, "one", None, "web"),
    (9005, "ONE", "aa", ""),
    (9006, "12 + 34 = 46 ...", "aa", "web"),
    (9007, "nul\0 no\xa0break é 🌵🌵 İstanbul ǅ 漢字 \ufeff\x85", "aa", "Web"),
    (9008, generate_text("long", 30_000), "aa", "books"),
    (9009, "z" * 20_000, "aa", "books"),
    (9010, "echo " * 2_000, "aa", "books"),
    (9011, generate_text("twice", 120), "aa", "web"),
    (9011, generate_text("twice", 120), "aa", "web"),
    (9012, generate_text("first of one id", 90), "aa", "web"),
    (9012, generate_text("second of one id", 70), "aa", "web"),
    (None, generate_text("no id", 80), "aa", "web"),
    (-(2**63), generate_text("lowest id", 60, "bb"), "bb", "🌵"),
    (2**63 - 1, generate_text("highest id", 60, "cc"), None, "\uffff"),
]

CLEAN_ROWS = [
    (n, generate_text(n, 40 + n * 7 % 400, lang), lang)
    for n in range(150)
    for lang in [list(LANGUAGES)[n % 3]]
]

LOW_QUALITY_ROWS = [
    (500, "### ".join(words_of(generate_text(500, 200))), "aa"),
    (501, "!! ".join(words_of(generate_text(501, 200, "bb").upper())), "bb"),
    (
        502,
        " | ".join(word for word in words_of(generate_text(502, 400)) if len(word) > 4),
        "aa",
    ),
    (503, " ".join(str(n**5) for n in range(200)), "cc"),
]
