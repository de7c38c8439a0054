"""State machines for byte-level BPE: an encoder from bytes to token ids, and a streaming decoder from ids to text."""

from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix

from reelmart.llm.chunks import TOKEN_ID_DTYPE

# Each arc takes about 300 bytes. Above this limit the table is cleared and rebuilt, which does not affect results.
MAX_ARCS = 400_000

# UTF-8 sequence length, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = (
    [1] * 0x80 + [0] * 0x40 + [2] * 0x20 + [3] * 0x10 + [4] * 0x08 + [1] * 0x08
)


class MergeTransducer:
    """A deterministic transducer that reads bytes and emits the same ids as rank-ordered BPE merging.

    The nondeterministic form has a candidate start for the current token at every position where the bytes read
    since are a prefix of some token. Each state here is the set of all such candidates, keyed by the bytes read but
    not yet emitted. No merge crosses a token boundary, so each candidate determines all preceding tokens, and the
    prefix common to all candidates is emitted. This limits the lookahead to a few tokens. The full subset
    construction would be too large, so arcs are compiled lazily from the merges on first use.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._beginnings = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._merged = lru_cache(maxsize=1 << 14)(self._merge)
        self._reset()

    def encode(self, piece: bytes) -> bytes:
        """Encode one pre-tokenized piece as packed ids. A piece that is already in the vocabulary is never split."""
        if piece in self._ranks:
            return self._packed([piece])
        if len(self._arcs) > MAX_ARCS:
            self._reset()
        arcs, state, output = self._arcs, 0, []
        for byte in piece:
            state, emitted = arcs.get(state << 8 | byte) or self.step(state, byte)
            output.append(emitted)
        return b"".join(output) + self._final_outputs[state]

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Compile the arc from ``state`` on ``byte``, and return its target state and the packed ids it emits."""
        buffer = self.lookahead[state] + bytes([byte])
        candidates = [
            self._merged(buffer[:start])
            for start in range(len(buffer) + 1)
            if buffer[start:] in self._beginnings
        ]
        common_tokens = commonprefix(candidates)
        arc = self._arcs[state << 8 | byte] = self._state(
            buffer[sum(map(len, common_tokens)) :]
        ), self._packed(common_tokens)
        return arc

    def _state(self, lookahead: bytes) -> int:
        if lookahead not in self._states:
            self._states[lookahead] = len(self.lookahead)
            self.lookahead.append(lookahead)
            self._final_outputs.append(self._packed(self._merged(lookahead)))
        return self._states[lookahead]

    def _reset(self) -> None:
        self.lookahead = [b""]
        self._states = {b"": 0}
        self._final_outputs = [b""]
        self._arcs: dict[int, tuple[int, bytes]] = {}

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        parts = [bytes([byte]) for byte in data]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts)

    def _packed(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join(
            [
                self._ranks[token].to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
                for token in tokens
            ]
        )


class StreamingDecoder:
    """Incrementally decodes token ids to text, buffering UTF-8 characters that are split across tokens.

    Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, tokens: Mapping[int, bytes]):
        self._tokens = tokens
        self._unfinished = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode ``ids`` and return the newly completed characters."""
        data = self._unfinished + b"".join(map(self._tokens.__getitem__, ids))
        # UTF-8 resynchronises at every leading byte, so the last three bytes determine the state.
        num_pending = num_missing = 0
        for byte in data[-3:]:
            if length := _CHARACTER_BYTES[byte]:
                num_pending, num_missing = 1, length - 1
            elif num_missing:
                num_pending = num_pending + 1
                num_missing = num_missing - 1
        num_complete = len(data) - num_pending if num_missing else len(data)
        self._unfinished = data[num_complete:]
        return data[:num_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. The result is empty unless the stream ends mid-character."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
