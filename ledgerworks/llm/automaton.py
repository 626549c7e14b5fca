"""Compiles regular expressions over bytes into one deterministic automaton.

The expressions become a nondeterministic automaton, subset construction makes
it deterministic, and minimisation merges states that accept alike from there
on. What is left is an array of transitions that numpy follows for thousands
of stretches of text side by side, for all expressions in one pass.
"""

from __future__ import annotations

from functools import cached_property
from re import _parser as regex

import numpy as np

#: Bytes that one lane of the pass covers, where the text allows a cut.
LANE_BYTES = 2048
#: With fewer lanes left than this, following each by itself is faster.
FEW_LANES = 40


class _Fragments:
    """States of a nondeterministic automaton: free moves, and moves by a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, items, start: int, backward: bool, either_case: bool) -> int:
        """Adds a parsed expression from a state on; returns the state where it ends."""
        for kind, value in reversed(items) if backward else items:
            name = str(kind)
            if name == "SUBPATTERN":
                _, flags, _, inner = value
                start = self.add(inner, start, backward, either_case or bool(flags & regex.SRE_FLAG_IGNORECASE))
            elif name == "BRANCH":
                end = self.state()
                for option in value[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(option, first, backward, either_case)].append(end)
                start = end
            elif name == "MAX_REPEAT":
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, backward, either_case)
                if most == regex.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, backward, either_case)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(inner, start, backward, either_case)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.moves[start].append((_bytes(name, value, either_case), end))
                start = end
        return start

    def closed(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _bytes(name: str, value, either_case: bool) -> frozenset[int]:
    if name == "LITERAL":
        found = {value}
    elif name == "IN":
        found = set()
        for kind, x in value:
            if str(kind) == "RANGE":
                found |= set(range(x[0], x[1] + 1))
            elif str(kind) == "LITERAL":
                found.add(x)
            elif str(kind) != "NEGATE":
                raise ValueError(f"not supported in a set of bytes: {kind}")
        if str(value[0][0]) == "NEGATE":
            found = set(range(256)) - found
    else:
        raise ValueError(f"not supported in an expression: {name}")
    if either_case:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
    return frozenset(found)


class Automaton:
    """A minimal deterministic automaton for up to 62 expressions.

    ``anywhere``: finds matches that start at any byte, else only at the first.
    ``backward``: reads the text from its end, so it finds where a match starts.
    """

    def __init__(self, patterns: list[str], anywhere: bool = True, backward: bool = False):
        parts = _Fragments()
        starts, ends = [], {}
        for k, pattern in enumerate(patterns):
            starts.append(parts.state())
            ends[parts.add(list(regex.parse(pattern.encode())), starts[-1], backward, False)] = 1 << k
        sets = {s for moves in parts.moves for s, _ in moves}
        # Bytes that no expression tells apart share a column of the table.
        kinds: dict[tuple[bool, ...], int] = {}
        self.columns = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)],
                                np.int32)
        samples = [int(np.flatnonzero(self.columns == c)[0]) for c in range(len(kinds))]

        first = parts.closed(starts)
        number, todo, table = {first: 0}, [first], []
        for subset in todo:
            row = []
            for byte in samples:
                reached = {t for s in subset for bytes_, t in parts.moves[s] if byte in bytes_}
                after = parts.closed(reached) | (first if anywhere else frozenset())
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
            table.append(row)
        accepts = np.array([sum(bit for s, bit in ends.items() if s in subset) for subset in todo], np.int64)
        self._minimise(np.array(table, np.int32), accepts)

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Splits states by what they accept, then by where they lead, until nothing splits; accepting ones come last."""
        group = np.unique(accepts, return_inverse=True)[1]
        while True:
            _, one, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True,
                                      return_inverse=True)
            if len(one) == group.max() + 1:
                break
            group = finer.ravel()
        one = np.array([np.flatnonzero(group == g)[0] for g in range(group.max() + 1)])
        order = np.argsort(accepts[one] > 0, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.table = place[group[table[one[order]]]].astype(np.int32)
        self.accepts = accepts[one[order]]
        self.start = int(place[group[0]])
        self.first_accepting = int((self.accepts == 0).sum())

    @cached_property
    def _lanes(self) -> tuple[np.ndarray, np.ndarray]:
        """The flat table, with a last column for the gap between texts; and the bytes after which a search begins anew."""
        width = self.table.shape[1] + 1
        wide = np.column_stack([self.table, np.full(len(self.table), self.start)]) * width
        forgets = (self.table == self.start).all(axis=0)[self.columns]
        return wide.ravel().astype(np.int32), forgets

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every byte that ends a match, by text and place: text numbers, ends (exclusive), bits of the expressions."""
        table, forgets = self._lanes
        width = self.table.shape[1] + 1
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        symbols = self.columns[data]
        symbols[text_ends - 1] = width - 1
        cut = forgets[data]
        cut[text_ends - 1] = True
        cuts = np.flatnonzero(cut) + 1
        begins = np.unique(np.append(0, cuts[np.searchsorted(cuts, np.arange(LANE_BYTES, len(data), LANE_BYTES))]))
        begins = begins[begins < len(data)]
        lengths = np.diff(np.append(begins, len(data)))
        longest_first = np.argsort(-lengths, kind="stable")
        at, lengths = begins[longest_first], lengths[longest_first]
        state = np.full(len(at), self.start * width, np.int32)
        accepting = self.first_accepting * width
        places, states = [], []
        for step in range(int(lengths[0]) if len(lengths) else 0):
            if lengths[-1] <= step:
                running = int(np.searchsorted(-lengths, -step, "left"))
                at, lengths, state = at[:running], lengths[:running], state[:running]
                if running < FEW_LANES:
                    for lane in range(running):
                        hit = self._follow(symbols[at[lane] + step:at[lane] + lengths[lane]], int(state[lane]) // width)
                        places.append(at[lane] + step + np.array([h[0] for h in hit], np.int64))
                        states.append(np.array([h[1] for h in hit], np.int64) * width)
                    break
            state = table[state + symbols[at + step]]
            if state.max() >= accepting:
                hit = np.flatnonzero(state >= accepting)
                places.append(at[hit] + step)
                states.append(state[hit])
        if not places:
            return (np.empty(0, np.int64),) * 3
        place, found = np.concatenate(places), self.accepts[np.concatenate(states) // width]
        order = np.argsort(place)
        place, found = place[order], found[order]
        text = np.searchsorted(text_ends, place, "right")
        return text, place + 1 - np.append(0, text_ends)[text], found

    def _follow(self, symbols: np.ndarray, state: int) -> list[tuple[int, int]]:
        """The places and states that accept in one stretch, byte by byte, for the few that are much longer than others."""
        rows, hits = self._rows, []
        for place, symbol in enumerate(symbols.tolist()):
            state = rows[state][symbol]
            if state >= self.first_accepting:
                hits.append((place, state))
        return hits

    @cached_property
    def _rows(self) -> list[list[int]]:
        return [[*row, self.start] for row in self.table.tolist()]

    def longest(self, data: bytes, start: int, stop: int) -> int | None:
        """Where the longest match from a place on ends, going down if ``stop`` lies before it; None without a match."""
        state, end = self.start, None
        step = 1 if stop >= start else -1
        dead, rows, columns = self._dead, self._rows, self._column_list
        for at in range(start, stop, step):
            state = rows[state][columns[data[at if step > 0 else at - 1]]]
            if state in dead:
                break
            if state >= self.first_accepting:
                end = at + step
        return end

    def first_end(self, data: bytes, start: int) -> int | None:
        """Where the first match to end, of those that begin at a place or after it, does so; None without a match."""
        state, rows, columns = self.start, self._rows, self._column_list
        for at in range(start, len(data)):
            state = rows[state][columns[data[at]]]
            if state >= self.first_accepting:
                return at + 1
        return None

    @cached_property
    def _column_list(self) -> list[int]:
        return self.columns.tolist()

    @cached_property
    def _dead(self) -> frozenset[int]:
        """States that accept nothing and are never left."""
        own = np.arange(len(self.table))
        return frozenset(np.flatnonzero((self.table == own[:, None]).all(axis=1) & (self.accepts == 0)).tolist())
