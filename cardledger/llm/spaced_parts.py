"""Per-part results of a byte-level tokenizer, remembered for parts seen before.

A byte-level tokenizer never joins a space that stands before a printing character to
what precedes it. So a text can be cut before each such space, every part handled alone,
and the results put together again. Running text repeats its parts, so most of the work
becomes a dictionary lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Parts remembered by one Python worker before it starts anew; bounds its memory.
MAX_PARTS = 1_000_000
_CUT = re.compile(r" (?=\S)")


class _Irregular(Exception):
    """A part that follows a space is empty or begins with white space."""


class _Parts(dict):
    def __init__(self, work: Callable[[str], object], lead: str):
        super().__init__()
        self.work, self.lead = work, lead

    def __missing__(self, part: str) -> object:
        if self.lead and (not part or part[0].isspace()):
            raise _Irregular
        if len(self) >= MAX_PARTS:
            self.clear()
        value = self[part] = self.work(self.lead + part)
        return value


class SpacedParts:
    """Applies ``work`` to every part of a text, each with its leading space."""

    def __init__(self, work: Callable[[str], object]):
        self._heads, self._rest = _Parts(work, ""), _Parts(work, " ")

    def of(self, text: str) -> list:
        return self._results(text, text.split(" "))

    def of_all(self, texts: list[str], work_all: Callable[[list[str]], list]) -> list[list]:
        """``of`` each text; ``work_all`` handles their new parts together, which can cost less."""
        cut = [text.split(" ") for text in texts]
        if len(self._rest) >= MAX_PARTS:
            self._rest.clear()
        new = {part for parts in cut for part in parts[1:]} - self._rest.keys()
        regular = [part for part in new if part and not part[0].isspace()]
        self._rest.update(zip(regular, work_all([" " + part for part in regular]), strict=True))
        return [self._results(text, parts) for text, parts in zip(texts, cut, strict=True)]

    def _results(self, text: str, parts: list[str]) -> list:
        head, *rest = parts
        try:
            return [self._heads[head], *map(self._rest.__getitem__, rest)]
        except _Irregular:
            head, *rest = _CUT.split(text)
            return [self._heads[head], *map(self._rest.__getitem__, rest)]
