"""Counterfactual sentence pairs, generated by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "nigerian", "russian", "turkish"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Generates counterfactuals from `groups` of interchangeable terms, matched as case-insensitive whole words."""

    def __init__(self, groups: Sequence[Sequence[str]], max_swaps: int):
        groups = [sorted({term.lower() for term in group}) for group in groups]
        if not groups or min(map(len, groups)) < 2:
            raise ValueError("Identity terms must come in groups of at least two.")
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        longest_first = sorted(self._others, key=len, reverse=True)
        self.any_term = "|".join(map(re.escape, longest_first))
        self._mention = re.compile(rf"\b(?:{self.any_term})\b")
        self._swaps = max_swaps

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield up to `max_swaps` lowercase pairs per matching sentence. The sentence's hash selects replacements."""
        for sentence in filter(self._mention.search, _SENTENCE.findall(text.lower())):
            seed = zlib.crc32(sentence.encode())
            for swapped in {
                self._swap(sentence, variant)
                for variant in range(seed, seed + self._swaps)
            }:
                yield sentence, swapped

    def _swap(self, sentence: str, variant: int) -> str:
        def get_replacement(match: re.Match) -> str:
            alternatives = self._others[match[0]]
            return alternatives[variant % len(alternatives)]

        return self._mention.sub(get_replacement, sentence)
