"""Detect and redact personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Strict regex patterns match the standard formats. A character-level tagger also runs on every text to catch formats
that the patterns miss, such as "name [at] host [dot] org" or a phone number without a country code.
"""

import ipaddress
import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import (
    bounded_sample,
    iter_chunks,
    limit_arrow_batch_size,
    map_chunks,
    select_texts,
    sanitized_text,
    working_tables,
)
from tabledoc.llm.tagger import Span, Tagger, train_tagger
from tabledoc.operators.sizing import repartition_if_small

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
EXAMPLE_CHARS = 64

# Only matches that capture ``rest`` count. Consuming a run even without it keeps the search linear on long runs.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9][0-9]*+(?P<rest>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+(?P<rest>[0-9][ ().0-9-]+[0-9])"),
}
# Prefilter: a pattern can only match a text that contains its substring.
_REQUIRED_SUBSTRINGS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Templates for synthetic training examples. "#" is a digit, "B" a byte, "H" a hex digit, "U" an uppercase letter or
# digit, "W" a word and "D" a top-level domain. The None key holds hard negatives that only resemble personal data.
_FORMAT_TEMPLATES = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W_W#@W-W.D",
        "W [at] W [dot] D",
        "W.W [at] W.D",
        "W(at)W.D",
        "W (at) W (dot) D",
        "W[at]W[dot]D",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "2HHH:HHH:HHHH:H:HHHH:HH:HHHH:HHHH",
        "2HHH:HHHH::HHH:HHHH",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    None: (
        "20##-0#-1#",
        "1#.0#.19##",
        "#/##/20##",
        "##:##:##",
        "#.#",
        "v#.##.#",
        "$###.##",
        "#,###,###",
        "19##",
        "(20##)",
        "##",
        "#####",
        "#######",
        "##%",
        "##-###",
        "19##-20##",
        '"' + "H" * 32 + '"',
        "U" * 16,
        "https://W.D/W/###",
        "W.W",
        "@W",
        "[#]",
        "(W)",
        "[W]",
        "W = W",
        "W-W",
        "W: W",
        "W at W",
        "W_W",
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    has_digit = re.search("[0-9]", text)
    spans = []
    for kind, pattern in _PATTERNS.items():
        if _REQUIRED_SUBSTRINGS[kind] in text and (has_digit or kind == "email"):
            matches = (
                match
                for match in pattern.finditer(text)
                if match["rest"] and _is_valid(kind, match[0])
            )
            spans.extend(Span(kind, *match.span()) for match in matches)
    return _sort_spans(spans)


def label_by_patterns(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the regex-matched ``spans``, for training when no other labels are available."""

    def label_chunk(chunk: pa.RecordBatch) -> dict:
        spans = [find_pattern_spans(text) for text in chunk["text"].to_pylist()]
        return {"doc_id": chunk["doc_id"], "text": chunk["text"], "spans": spans}

    return map_chunks(
        select_texts(documents),
        label_chunk,
        f"doc_id long, text string, spans {SPANS_TYPE}",
    )


def train_personal_data_tagger(
    labelled: DataFrame, max_excerpts: int = 4_000, num_synthetic: int = 8_000
) -> Tagger:
    """Train a tagger on at most ``max_excerpts`` excerpts of ``labelled``, which has ``text`` and ``spans`` columns.

    One excerpt is extracted around each span, plus one at a random position in each text. ``num_synthetic`` more
    examples are generated by inserting rarer formats and hard negatives into the excerpts without spans, so even
    empty input produces a working tagger.
    """

    def extract_chunk_excerpts(chunk: pa.RecordBatch) -> dict:
        rows = chunk.to_pylist()
        chunk_excerpts = [
            excerpt
            for row in rows
            for excerpt in _extract_excerpts(
                row["text"], [Span(**span) for span in row["spans"] or ()]
            )
        ]
        return {
            "text": [text for text, _ in chunk_excerpts],
            "spans": [spans for _, spans in chunk_excerpts],
        }

    excerpts = map_chunks(
        labelled.select(sanitized_text(), "spans"),
        extract_chunk_excerpts,
        f"text string, spans {SPANS_TYPE}",
    )
    sample = excerpts.distinct().orderBy(F.xxhash64("text", "spans")).take(max_excerpts)
    examples = [(text, [Span(*span) for span in spans]) for text, spans in sample]
    negative_texts = [text for text, spans in examples if not spans]
    rng = random.Random(0)
    return train_tagger(
        examples
        + [
            _generate_synthetic_example(negative_texts, rng)
            for _ in range(num_synthetic)
        ],
        KINDS,
    )


def bootstrap_tagger(documents: DataFrame, max_documents: int = 3_000) -> Tagger:
    """Train a tagger on at most ``max_documents`` documents, sampled by hash and labelled by the regex patterns."""
    sampled_ids = F.broadcast(
        bounded_sample(documents.select("doc_id"), max_documents, "doc_id")
    )
    with working_tables(documents.sparkSession) as store:
        # Materialize the labels, since two Python steps in one task would double every executor's Python workers.
        return train_personal_data_tagger(
            store(label_by_patterns(documents.join(sampled_ids, "doc_id", "left_semi")))
        )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, the regex-matched ``base_spans`` and all ``spans`` for each row, without a shuffle.

    Spans use character offsets and are sorted by start and then kind. Tagger spans are included if they overlap no
    regex match and pass validation for their kind. Null or empty texts have no spans, and long texts are not
    truncated. Null ids and duplicate rows are preserved.
    """

    def find_chunk_spans(chunk: pa.RecordBatch) -> dict:
        _, base_spans, spans = zip(*_detect_spans(chunk["text"], tagger))
        return {"doc_id": chunk["doc_id"], "base_spans": base_spans, "spans": spans}

    return map_chunks(
        select_texts(documents),
        find_chunk_spans,
        f"doc_id long, base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first one's kind. Null texts stay null; other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        chunk_detections = (
            _detect_spans(chunk["text"], tagger)
            for chunk in iter_chunks(pa.record_batch({"text": texts}))
        )
        redacted_chunks = [
            pa.array(
                [_redact(text, spans) for text, _, spans in detections], pa.string()
            )
            for detections in chunk_detections
        ]
        return pa.concat_arrays(redacted_chunks or [texts])

    limit_arrow_batch_size(documents.sparkSession)
    return repartition_if_small(documents).withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_texts(sanitized_text()))
    )


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its regex spans and its combined regex and tagger spans."""
    for text, tagged_spans in zip(texts.to_pylist(), tagger.tag(texts)):
        base_spans = find_pattern_spans(text)
        covered = (
            {pos for span in base_spans for pos in range(span.start, span.end)}
            if tagged_spans
            else set()
        )
        extra_spans = (
            _resolve_span_kind(span, text)
            for span in tagged_spans
            if covered.isdisjoint(range(span.start, span.end))
        )
        yield text, base_spans, _sort_spans([*base_spans, *filter(None, extra_spans)])


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _resolve_span_kind(span: Span, text: str) -> Span | None:
    """Assign the first kind that validates, starting with the predicted one, as numeric kinds are easily confused."""
    candidates = (span._replace(kind=kind) for kind in (span.kind, *KINDS))
    return next(
        (candidate for candidate in candidates if _is_plausible_span(candidate, text)),
        None,
    )


def _is_plausible_span(span: Span, text: str) -> bool:
    """Check that a tagged span is not part of a longer word or number and is valid for its kind once deobfuscated."""
    before = text[max(span.start - 2, 0) : span.start]
    after = text[span.end : span.end + 2]
    if re.search(r"(\w|\d[.-])\Z", before) or re.match(r"\w|[.-]\d", after):
        return False
    value = re.sub(
        r" ?[\[(](dot|\.)[\])] ?",
        ".",
        re.sub(r" ?[\[(]at[\])] ?", "@", text[span.start : span.end]),
    )
    if span.kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", value))
    if span.kind == "ip":
        try:
            return bool(ipaddress.ip_address(value)) and len(value) >= len("0.0.0.0")
        except ValueError:
            return False
    has_valid_format = span.kind == "card" or not value.isdigit()
    return (
        has_valid_format
        and bool(re.fullmatch(r"[0-9 ()+.-]+", value))
        and _is_valid(span.kind, value)
    )


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _extract_excerpts(
    text: str, spans: Sequence[Span]
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short excerpts of a labelled text, skipping any that truncate a span and would mislead training."""
    rng = random.Random(text)
    starts = [
        span.start - rng.randint(0, max(EXAMPLE_CHARS - (span.end - span.start), 0))
        for span in spans
    ]
    for start in [*starts, rng.randint(0, len(text)) - EXAMPLE_CHARS // 2]:
        start, end = max(start, 0), min(start + EXAMPLE_CHARS, len(text))
        overlapping = [span for span in spans if span.start < end and start < span.end]
        if all(start <= span.start and span.end <= end for span in overlapping):
            yield text[start:end], [
                Span(kind, span_start - start, span_end - start)
                for kind, span_start, span_end in overlapping
            ]


def _generate_synthetic_example(
    negative_texts: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert one or two randomly filled templates between the words of a span-free excerpt or of random text."""
    context = (
        rng.choice(negative_texts)
        if negative_texts and rng.random() < 0.8
        else _fill_template("W W, W W. W W W", rng)
    )
    parts: list[tuple[str | None, str]] = [
        (None, word + " ") for word in context.split(" ")
    ]
    for kind in rng.choices(
        list(_FORMAT_TEMPLATES), weights=(3, 2, 2, 3, 5), k=rng.randint(1, 2)
    ):
        separator = rng.choice([" "] * 5 + [", ", ". ", ".\n", "\n", "!! ", "; "])
        insert_at = rng.choice(
            [
                0,
                *(
                    index + 1
                    for index, part in enumerate(parts)
                    if part[1][-1].isspace()
                ),
            ]
        )
        parts[insert_at:insert_at] = [
            (kind, _fill_template(rng.choice(_FORMAT_TEMPLATES[kind]), rng)),
            (None, separator),
        ]
    text, spans = "", []
    for kind, part in parts[rng.randint(max(insert_at - 5, 0), insert_at) :]:
        if len(text) + len(part) > EXAMPLE_CHARS:
            break
        spans += [Span(kind, len(text), len(text) + len(part))] if kind else []
        text += part
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(16):x}",
        "U": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "D": lambda: rng.choice(("com", "org", "net", "de", "fr", "es")),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
