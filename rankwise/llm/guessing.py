"""How many guesses a password takes: the cheapest way to put it together from guessable pieces.

A value is cut into words, dates, repeats, keyboard walks and single characters. Every piece has a
cost in bits, the logarithm of the guesses it takes, and dynamic programming finds the cheapest cut.
"""

from __future__ import annotations

import re
from math import log2

#: Keyboard rows from top to bottom, each half a key further to the right, and the alphabet.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
#: Characters that stand in for letters.
LOOKALIKES = str.maketrans("@4301!5$7", "aaeoiisst")
#: Bits to choose the kind of a piece, and to guess the rest of it.
KIND_BITS = 2.0
DAY_BITS, YEAR_BITS = log2(366 * 200), log2(200)
DIGIT_BITS, LETTER_BITS, CAPITAL_BITS, OTHER_BITS = log2(10), log2(26), log2(52), log2(60)
SHORTEST_WORD, LONGEST_WORD = 3, 24
#: Longest unit of a repeat.
LONGEST_UNIT = 16

DAY, MONTH, YEAR, GAP = "(?:0[1-9]|[12][0-9]|3[01])", "(?:0[1-9]|1[0-2])", "(?:19|20)[0-9]{2}", "[-/._]?"
DATES = [(re.compile(pattern), bits) for pattern, bits in (
    (YEAR + GAP + MONTH + GAP + DAY, DAY_BITS), (DAY + GAP + MONTH + GAP + YEAR, DAY_BITS),
    (MONTH + GAP + DAY + GAP + YEAR, DAY_BITS), (DAY + GAP + MONTH + GAP + "[0-9]{2}", DAY_BITS), (YEAR, YEAR_BITS))]


def neighbours() -> dict[str, tuple[int, int]]:
    """The direction of the step between every two keys next to each other."""
    place = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
    steps = [(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)]
    found = {a + b: (y, x) for a, (row, column) in place.items() for b, other in place.items()
             if (y := other[0] - row, x := other[1] - column) in steps}
    return found | {a + b: (0, 1) for a, b in zip(ALPHABET, ALPHABET[1:])} | {b + a: (0, -1) for a, b in zip(ALPHABET, ALPHABET[1:])}


STEPS = neighbours()
DIRECTIONS = set(STEPS.values())


def character_bits(c: str) -> float:
    if c.isdigit():
        return DIGIT_BITS
    return (CAPITAL_BITS if c.isupper() else LETTER_BITS) if c.isalpha() else OTHER_BITS


def walks(text: str) -> list[tuple[int, float]]:
    """For each place, the end of the keyboard walk that starts there, and its cost: first key, length and every turn."""
    found, end, turns, last = [], len(text), 0, None
    for i in range(len(text) - 1, -1, -1):
        step = STEPS.get(text[i:i + 2])
        if step is None:
            end, turns = i + 1, 0
        turns, last = turns + (step is not None and step != last), step
        found.append((end, log2(47) + log2(end - i) + turns * log2(len(DIRECTIONS))))
    return found[::-1]


def guess_bits(value: str, words: dict[str, float]) -> float:
    """Bits to guess `value`; `words` has the bits for each known word in lower case.

    A repeat or a walk ends where it stops matching. The work grows in proportion to the length.
    """
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    plain, size = low.translate(LOOKALIKES), len(value)
    best = [0.0] + [float("inf")] * size
    again = {}  # for each unit: how far the text repeats what stands a unit before, from each place on
    for unit in range(1, min(LONGEST_UNIT, size - 1) + 1):
        run = [0] * (size + 1)
        for i in range(size - 1, unit - 1, -1):
            run[i] = run[i + 1] + 1 if low[i] == low[i - unit] else 0
        again[unit] = run
    walked = walks(low)
    for i in range(size):
        pieces = [(i + 1, character_bits(value[i]))]
        for end in range(i + SHORTEST_WORD, min(size, i + LONGEST_WORD) + 1):
            if (bits := words.get(low[i:end], words.get(plain[i:end]))) is not None:
                capitals = sum(map(str.isupper, value[i:end]))
                changed = sum(a != b for a, b in zip(low[i:end], plain[i:end])) if low[i:end] not in words else 0
                pieces.append((end, KIND_BITS + bits + min(capitals, end - i - capitals + 1) + changed))
        if value[i].isdigit():
            pieces += [(found.end(), KIND_BITS + bits) for pattern, bits in DATES if (found := pattern.match(value, i))]
        pieces += [(i + run[i], KIND_BITS + log2(unit) + log2(run[i])) for unit, run in again.items() if run[i] >= max(2, unit)]
        if walked[i][0] - i >= 3:
            pieces.append((walked[i][0], KIND_BITS + walked[i][1]))
        for end, bits in pieces:
            best[end] = min(best[end], best[i] + bits)
    return best[size]
