"""Tokenize batches of texts within a task, caching token ids so that each distinct word is tokenized once."""

import json
from array import array
from collections.abc import Callable, Iterable
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayline.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    hash_ranges,
    concat_ranges,
    to_utf8_bytes,
)

ID_TYPE = np.dtype("<u4")

# Cache capacity: 84 MB in total, enough for about two million distinct words.
SLOTS = 1 << 22
REMEMBERED_IDS = 1 << 23

_WORDS_PER_CALL = 32

# The split pattern and normalizers used by tokenizers that split text into words and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_METASPACE = "\u2581"


def _build_byte_mask(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
_IS_LETTER = _build_byte_mask(range(ord("a"), ord("z") + 1)) | _build_byte_mask(
    range(ord("A"), ord("Z") + 1)
)
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?")
# Every non-ASCII whitespace character starts with one of these four bytes.
_IS_VISIBLE_START = _build_byte_mask(range(0x21, 0x100)) & ~_build_byte_mask(
    b"\xc2\xe1\xe2\xe3"
)


def _segment_bounds(texts: Ragged) -> np.ndarray:
    """Return offsets at which the byte-level pattern always splits, regardless of context.

    These are before a word's leading space, between a letter and punctuation, and around an isolated newline.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    is_interior = ~(is_boundary[:-1] | is_boundary[1:])
    spaces, newlines, punctuation = (
        np.flatnonzero(is_interior & mask)
        for mask in (data == 0x20, data == 0x0A, _IS_PUNCTUATION[data])
    )
    newlines = newlines[
        _IS_VISIBLE[data[newlines - 1]] & _IS_VISIBLE_START[data[newlines + 1]]
    ]
    for offsets in (
        spaces[_IS_VISIBLE_START[data[spaces + 1]]],
        punctuation[_IS_LETTER[data[punctuation - 1]]],
        newlines,
        newlines + 1,
    ):
        is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits on the byte-level pattern and uses one character per byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _uses_word_pattern(definition: dict) -> bool:
    """Return whether the tokenizer keeps only matches of the word pattern, which never span two segments."""
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        pre_tokenizers[:1] == [expected_split]
        and (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    )


def _is_context_independent(definition: dict) -> bool:
    """Return whether no added token crosses a segment boundary and identical segments always get the same ids."""
    added_tokens = definition["added_tokens"]
    padded_tokens = to_utf8_bytes(
        pa.array([f"a{token['content']}a" for token in added_tokens], pa.string())
    )
    return (
        not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(token["content"].isascii() for token in added_tokens)
        and len(_segment_bounds(padded_tokens)) == len(padded_tokens.bounds)
    )


def _decode_strings(texts: Ragged) -> list[str]:
    content = texts.values.tobytes()
    return [
        content[start:end].decode() for start, end in pairwise(texts.bounds.tolist())
    ]


def _to_ragged(rows: Iterable[list[int]]) -> Ragged:
    ids, bounds = array("I"), [0]
    for row in rows:
        ids.fromlist(row)
        bounds.append(len(ids))
    return Ragged(np.array(ids, ID_TYPE), np.array(bounds))


class _SegmentCache:
    """A direct-mapped cache of token ids, keyed by the 64-bit hash of each segment."""

    def __init__(self):
        self._hashes, self._starts, self._sizes = (
            np.zeros(SLOTS, dtype) for dtype in (np.uint64, np.int32, np.uint8)
        )
        self._ids = np.zeros(REMEMBERED_IDS, ID_TYPE)
        self._used = 0

    def encode(
        self,
        texts: Ragged,
        boundaries: np.ndarray,
        tokenize: Callable[[Ragged], Ragged],
    ) -> Ragged:
        """Return the token ids of each text, splitting at `boundaries` and calling `tokenize` on cache misses."""
        segments = Ragged(texts.values, boundaries)
        hashes = hash_ranges(texts.values, boundaries[:-1], boundaries[1:])
        slots = (hashes % len(self._hashes)).view(np.int64)
        if self._used + len(texts.values) > len(self._ids):
            self._hashes[:], self._used = 0, 0
            self._ids = np.zeros(REMEMBERED_IDS, ID_TYPE)
        starts = self._starts[slots].astype(np.int64)
        sizes = self._sizes[slots].astype(np.int64)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, unique_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_ids = tokenize(segments.take(misses[unique_idx]))
        starts[misses], sizes[misses] = (
            self._used + new_ids.bounds[inverse_idx],
            new_ids.sizes[inverse_idx],
        )
        if self._used + len(new_ids.values) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(new_ids.values))
        self._ids[self._used : self._used + len(new_ids.values)] = new_ids.values
        self._used += len(new_ids.values)

        cacheable = misses[unique_idx][new_ids.sizes < 256]
        target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        (
            self._hashes[target_slots],
            self._starts[target_slots],
            self._sizes[target_slots],
        ) = (values[cacheable[first_idx]] for values in (hashes, starts, sizes))
        return Ragged(
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, texts.bounds)],
        )


class Encoder:
    """Encode texts with a `tokenizers` definition, without adding special tokens, truncating or padding.

    With `specials_as_text`, special token strings that appear in a text are encoded as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(definition)
        self._token_sizes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        tokenize = (
            self._encode_in_rows
            if _is_byte_level(config)
            else self._encode_each if _uses_word_pattern(config) else None
        )
        self._learn = tokenize if _is_context_independent(config) else None
        self._memory = _SegmentCache()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        if self._learn is None:
            return self._encode_each(texts)
        return self._memory.encode(texts, _segment_bounds(texts), self._learn)

    def token_bytes(self) -> Ragged:
        """Return the raw bytes of each entry in a byte-level vocabulary, indexed by token id."""
        # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
        alphabet = set(map(ord, ByteLevel.alphabet()))
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), start=256)
        )
        entries = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(len(self._token_sizes))
        )
        return to_utf8_bytes(
            pa.array(
                [
                    entry.translate(byte_decoder).encode("latin-1", "replace")
                    for entry in entries
                ]
            )
        )

    def _encode_in_rows(self, segments: Ragged) -> Ragged:
        """Tokenize space-prefixed words in concatenated runs, then split the ids back into segments by byte length."""
        data = segments.values
        starts = segments.bounds[:-1]
        merge_with_previous = (
            (data[starts] == 0x20)
            & (segments.sizes > 1)
            & _IS_VISIBLE_START[data.take(starts + 1, mode="clip")]
        )
        merge_with_previous[::_WORDS_PER_CALL] = False
        ids = self._encode_each(
            Ragged(data, np.append(starts[~merge_with_previous], len(data)))
        ).values
        return Ragged(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), segments.bounds),
        )

    def _encode_each(self, texts: Ragged) -> Ragged:
        batches = batched(_decode_strings(texts), _WORDS_PER_CALL)
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _to_ragged(
            encoding.ids for encodings in encoded_batches for encoding in encodings
        )


class SentencePieceEncoder:
    """Encode texts with a `sentencepiece` model. Texts must include the leading space that the model would add."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        probe = " A  \uff21e\u0301\t "
        has_identity_normalizer = self._processor.normalize(
            probe
        ) == f" {probe}".replace(" ", _METASPACE)
        self._by_words = has_identity_normalizer and not any(
            _METASPACE in piece.lstrip(_METASPACE) for piece in self._pieces
        )
        self._memory = _SegmentCache()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        if not self._by_words:
            return self._encode_each(texts)
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.bounds] = True
        spaces = np.flatnonzero((data == 0x20) & ~(is_boundary[:-1] | is_boundary[1:]))
        # Pieces contain spaces only as a prefix, and a literal metaspace in the text also counts as a space.
        is_boundary[
            spaces[
                (data[spaces - 1] != 0x20)
                & (data[spaces - 1] != _METASPACE.encode()[-1])
            ]
        ] = True
        return self._memory.encode(
            texts, np.flatnonzero(is_boundary), self._encode_each
        )

    def token_bytes(self) -> Ragged:
        """Return the raw bytes of each piece, indexed by token id."""
        piece_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if self._processor.is_byte(token_id)
                else piece.replace(_METASPACE, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]
        return to_utf8_bytes(pa.array(piece_bytes))

    def _encode_each(self, texts: Ragged) -> Ragged:
        return _to_ragged(
            self._processor.encode(
                [text[1:] for text in _decode_strings(texts)], num_threads=1
            )
        )
