"""Count byte-level BPE tokens using vectorized merges over a ragged array of pre-tokens."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tabledoc.llm.frames import CHUNK_BYTES, map_chunks, select_texts
from tabledoc.llm.ragged import offsets_of, concat_ranges, row_sums, run_offsets
from tabledoc.llm.words import to_utf8_bytes

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches unassigned or recently assigned characters. Unicode versions disagree on whether these are letters.
_NEW_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE merge table. The merge of rank ``r`` replaces the two symbols packed in ``pairs[r]`` with ``merged[r]``."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_tokens: tuple[str, ...]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Pre-tokens are deduplicated across the batch before merging."""
        pre_token_regex = regex.compile(PRE_TOKEN_PATTERN)
        special_token_regex = regex.compile(
            "|".join(map(regex.escape, self.special_tokens)) or "(?!)"
        )
        has_new_characters = pc.match_substring_regex(texts, _NEW_CHARACTER).to_pylist()
        segments_by_text = [
            special_token_regex.split(text) for text in texts.to_pylist()
        ]
        pre_tokenizers = [
            _pre_tokenize_with_library if needs_fallback else pre_token_regex.findall
            for needs_fallback in has_new_characters
        ]
        pre_tokenized = [
            pre_tokenize(segment)
            for pre_tokenize, segments in zip(pre_tokenizers, segments_by_text)
            for segment in segments
        ]
        dict_encoded = (
            pa.array(pre_tokenized, pa.list_(pa.string())).flatten().dictionary_encode()
        )
        tokens_per_pre_token = self.surviving_symbols(
            *to_utf8_bytes(dict_encoded.dictionary)
        )[dict_encoded.indices.to_numpy()]
        tokens_per_segment = row_sums(
            tokens_per_pre_token,
            offsets_of([len(segment) for segment in pre_tokenized]),
        )
        return (
            row_sums(
                tokens_per_segment + 1,
                offsets_of([len(segments) for segments in segments_by_text]),
            )
            - 1
        )

    def surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each non-empty byte sequence after applying all merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Sequences with no mergeable
        pairs are dropped from the working array.
        """
        token_counts = np.diff(offsets)
        active_idx = np.arange(len(token_counts))
        symbols = self.byte_symbols[data]
        ranks = np.empty(len(symbols), np.int32)
        stale_idx = np.arange(len(symbols))
        while len(active_idx):
            ranks[stale_idx] = self._ranks(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            lengths = np.diff(offsets)
            has_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            token_counts[active_idx] -= np.diff(np.searchsorted(merge_idx, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_idx = active_idx[has_merge]
            offsets = offsets_of(token_counts[active_idx])
            stale_idx = np.flatnonzero(ranks < 0)
        return token_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def load_encoding(path: str) -> BytePairEncoding:
    """Load a byte-level BPE from a local JSON file in the ``tokenizers`` library format."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )
    if model["type"] != "BPE" or not is_plain_byte_level:
        raise ValueError(f"{path} is not a plain byte-level BPE")
    vocab = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return BytePairEncoding(
        byte_symbols=np.array(
            [vocab[character] for character in _byte_characters()], np.int32
        ),
        pairs=pd.Index([vocab[left] << 32 | vocab[right] for left, right in merges]),
        merged=np.array([vocab[left + right] for left, right in merges], np.int32),
        special_tokens=tuple(
            sorted(
                (token["content"] for token in config["added_tokens"]),
                key=len,
                reverse=True,
            )
        ),
    )


def count_tokens(documents_df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or empty texts have
    zero tokens, and long texts are never truncated. Null IDs and duplicate rows are preserved.
    """

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"]
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(texts),
            "n_tokens": encoding.count(texts),
        }

    return map_chunks(
        select_texts(documents_df),
        count_chunk,
        "doc_id long, n_bytes long, n_tokens long",
        2 * CHUNK_BYTES,
    )


def _pre_tokenize_with_library(text: str) -> list[str]:
    """Pre-tokenize using the ``tokenizers`` library's Unicode tables. Several times slower than the regex."""
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlaps (e.g. "aa" in "aaaa") by keeping every other position in a consecutive run, from the left."""
    runs = run_offsets(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, np.diff(runs)) % 2 == 0]


def _byte_characters() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and chr(byte) != " "
            else next(placeholders)
        )
        for byte in range(256)
    ]
