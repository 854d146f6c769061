"""Vectorized token counting for byte-level BPE tokenizers.

Each chunk of texts is split into pre-tokens, which are deduplicated and concatenated into one symbol array. Each
pass merges the lowest-ranked pair of every pre-token using a few array operations, and drops pre-tokens with no
mergeable pairs from the active set. The symbols left in each pre-token are its tokens.
"""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.errors import ConfigurationError
from tillstream.functions import ColumnOrName
from tillstream.llm import ragged
from tillstream.llm.runtime import decode_texts, map_texts
from tillstream.llm.terms import code_points

# Each distinct pre-token is merged once per chunk, so larger chunks gain more from deduplication.
CHUNK_BYTES = 1 << 21

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.int32).max


def token_count(text: ColumnOrName, tokenizer_file: str | Path) -> Column:
    """Count the tokens in each text, matching the `tokenizers` library with no special tokens added.

    Null and empty texts have zero tokens. A special token that appears in the text counts as one token. Texts are
    never truncated, and the count does not depend on any other row or column.
    """
    broadcast_table = SparkSession.active().sparkContext.broadcast(
        MergeTable.load(tokenizer_file)
    )
    return map_texts(
        text,
        lambda texts: broadcast_table.value.count_tokens(decode_texts(texts)),
        "long",
        CHUNK_BYTES,
    )


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "name the folder of the tokenizers, or set TOKENIZER_DIR"
        )
    return Path(directory, name)


@dataclass(frozen=True)
class MergeTable:
    byte_symbols: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_by_rank: np.ndarray
    special_strings: re.Pattern

    @classmethod
    def load(cls, tokenizer_file: str | Path) -> "MergeTable":
        config = json.loads(Path(tokenizer_file).read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ConfigurationError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        order = np.argsort(pairs)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            byte_symbols=np.array(
                [vocab[character] for character in _byte_alphabet()], np.int64
            ),
            pairs=pairs[order],
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_by_rank=np.array(
                [vocab[left + right] for left, right in merges], np.int64
            ),
            special_strings=re.compile(
                "|".join(map(re.escape, special_tokens)) or "(?!)"
            ),
        )

    def count_tokens(self, texts: list[str]) -> np.ndarray:
        splits_by_text = [self.special_strings.split(text) for text in texts]
        pre_tokens, split_offsets = _pre_tokenize(
            [split for splits in splits_by_text for split in splits]
        )
        encoded = pre_tokens.dictionary_encode()
        token_counts = self._surviving_symbols(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        n_splits = ragged.sequence_lengths(splits_by_text)
        return (
            np.diff(
                ragged.lengths_to_offsets(token_counts)[
                    split_offsets[ragged.lengths_to_offsets(n_splits)]
                ]
            )
            + n_splits
            - 1
        )

    def _surviving_symbols(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all BPE merges."""
        lengths = ragged.sequence_lengths(pre_tokens)
        symbols = self.byte_symbols[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        ranks = np.empty(len(symbols), np.int32)
        active_indices = np.arange(len(lengths))
        stale_positions = np.arange(len(symbols) - 1)
        while len(active_indices):
            active_lengths = lengths[active_indices]
            offsets = ragged.lengths_to_offsets(active_lengths)
            pairs = symbols[stale_positions] << 32 | symbols[stale_positions + 1]
            ranks[stale_positions] = self.pair_ranks[
                ragged.lookup_sorted(self.pairs, pairs)
            ]
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks != _NO_MERGE, active_lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(
                    keep_mask & (ranks == np.repeat(min_ranks, active_lengths))
                )
            )

            symbols[merge_positions] = self.merged_by_rank[ranks[merge_positions]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_positions], keep_mask[merge_positions + 1] = True, False
            lengths[active_indices] -= np.diff(
                np.searchsorted(merge_positions, offsets)
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_merged = is_merged[keep_mask]
            active_indices = active_indices[min_ranks != _NO_MERGE]
            stale_positions = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        return lengths


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting from the left."""
    _, run_lengths = ragged.runs(positions - np.arange(len(positions)))
    return positions[ragged.concat_ranges(0, run_lengths) % 2 == 0]


def _pre_tokenize(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens, and each text's offset into that array.

    A pre-token is a contraction, a run of one character class with an optional leading space, or whitespace.
    """
    joined = "".join(texts)
    points = code_points(joined)
    text_offsets = ragged.lengths_to_offsets(ragged.sequence_lengths(texts))
    char_classes = _classify_code_points(points)
    is_text_boundary = np.zeros(len(points) + 1, bool)
    is_text_boundary[text_offsets] = True

    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    content = joined.encode()
    starts = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(content, np.uint8) & 0xC0 != 0x80, True)
    )
    buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ), np.searchsorted(starts, text_offsets)


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Classes differ between Unicode versions, so each code point is classified once by `tokenizers` and cached.
    """
    class_cache = _char_class_cache()
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(points[class_cache.take(points) == _UNSEEN]):
        examples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}.items()
        matching_classes = (
            char_class
            for char_class, example in examples
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1
        )
        class_cache[code_point] = next(matching_classes, _SPACE)
    return class_cache.take(points)


@cache
def _char_class_cache() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            character
            if character.isprintable() and character != " "
            else next(placeholders)
        )
        for character in map(chr, range(256))
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
