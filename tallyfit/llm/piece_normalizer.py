"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator

import numpy as np

WORD_BOUNDARY_MARKER = "▁"

_SPACE = ord(" ")

# Maps the start offset of a rule match to (end offset, replacement).
Matches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's precompiled rewrite rules: a size header, a double-array trie and null-terminated replacements.

    Each trie unit encodes its byte label (bits 0-7), an end-of-rule flag (bit 8) and the offset of its children
    (bits 9-30). A unit with bit 31 set stores the offset of a replacement instead.
    """

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._places = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def longest_matches(self, data: np.ndarray, starts: np.ndarray) -> Matches:
        """Return the longest rule match, if any, at each start offset. Trie traversal is vectorised across offsets."""
        if not len(self._labels):
            return {}
        matches = {}
        children = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            next_bytes = data[starts + depth]
            units = children[in_bounds] ^ next_bytes
            has_transition = self._labels[units] == next_bytes
            starts = starts[has_transition]
            units = units[has_transition]
            children = self._children[units]
            depth = depth + 1
            is_terminal = self._ends_rule[units]
            for start, offset in zip(
                starts[is_terminal].tolist(),
                self._places[children[is_terminal]].tolist(),
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


class Normalizer:
    """Normalises text by applying a parsed ``ModelProto``'s character map, then its whitespace rules."""

    def __init__(self, model):
        self._spec = model.normalizer_spec
        self._mark_word_ends = model.trainer_spec.treat_whitespace_as_suffix
        self._map = CharacterMap(self._spec.precompiled_charsmap)
        user_symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._reserved = (
            re.compile(b"(?=(" + symbol_pattern + b"))") if user_symbols else None
        )

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and the source offset of each byte, followed by the end offset."""
        matches = self._matches(source)
        start = (
            _skip_leading_spaces(source, matches)
            if self._spec.remove_extra_whitespaces
            else 0
        )
        if start == len(source):
            return b"", np.array([start])
        segments, segment_offsets = zip(*_apply_rewrites(source, matches))
        data = np.frombuffer(b"".join(segments), np.uint8)
        offsets = np.concatenate(segment_offsets)
        if self._spec.remove_extra_whitespaces:
            keep_mask = (data != _SPACE) | np.append(False, data != _SPACE)[:-1]
            data = data[keep_mask]
            offsets = offsets[np.append(keep_mask, True)]

        space = WORD_BOUNDARY_MARKER if self._spec.escape_whitespaces else " "
        space_bytes = space.encode()
        text = data.tobytes().replace(b" ", space_bytes)
        offsets = np.repeat(
            offsets, np.append(np.where(data == _SPACE, len(space_bytes), 1), 1)
        )
        if self._spec.add_dummy_prefix and not self._mark_word_ends:
            text = space_bytes + text
            offsets = np.append(np.full(len(space_bytes), start), offsets)
        if self._spec.remove_extra_whitespaces:
            text = text.decode().rstrip(space).encode()
            offsets = offsets[: len(text) + 1]
        if self._spec.add_dummy_prefix and self._mark_word_ends:
            text = text + space_bytes
            offsets = np.append(offsets, np.full(len(space_bytes), offsets[-1]))
        return text, offsets

    def _matches(self, source: bytes) -> Matches:
        """Find the longest match at each character. User-defined symbols take precedence and are left unchanged."""
        data = np.frombuffer(source, np.uint8)
        matches = self._map.longest_matches(
            data, np.flatnonzero(_char_start_mask(source))
        )
        if self._reserved:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self._reserved.finditer(source)
            }
        return matches


def _char_start_mask(source: bytes) -> np.ndarray:
    return np.frombuffer(source, np.uint8) & 0xC0 != 0x80


def _skip_leading_spaces(source: bytes, matches: Matches) -> int:
    position = 0
    while True:
        end, replacement = matches.get(
            position, (position + 1, source[position : position + 1])
        )
        if replacement != b" ":
            return position
        position = end


def _apply_rewrites(
    source: bytes, matches: Matches
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield (segment, source offsets) pairs in order. Each byte maps to the start of its character or rule match."""
    offsets = np.append(
        np.maximum.accumulate(np.arange(len(source)) * _char_start_mask(source)),
        len(source),
    )
    position = 0
    for start, (end, replacement) in sorted(matches.items()):
        if start >= position:
            yield source[position:start], offsets[position:start]
            yield replacement, np.full(len(replacement), start)
            position = end
    yield source[position:], offsets[position:]
