"""Personal data: format-preserving pseudonyms from a keyed permutation.

Card, phone and social security numbers, network addresses, dates and mail
addresses are found by their format and validated. Each is then moved to
another valid value of the same format by a Feistel network over exactly the
values of that format. The permutation depends on the key alone, so equal
values stay equal in every document and different ones stay different, and
whoever has the key can turn a pseudonym back.
"""

from __future__ import annotations

import bisect
import datetime
import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8


class Permutation:
    """A keyed one-to-one mapping of the numbers below ``size`` onto themselves."""

    def __init__(self, key: bytes, size: int, purpose: str):
        self.size = size
        self.left = max(1, math.isqrt(size - 1) + 1) if size > 1 else 1
        self.right = -(-size // self.left)
        self.hash = hashlib.blake2b(purpose.encode() + b"/%d" % size, key=key[:64], digest_size=24)

    def _noise(self, turn: int, half: int) -> int:
        h = self.hash.copy()
        h.update(b"/%d/%d" % (turn, half))
        return int.from_bytes(h.digest(), "big")

    def _pass(self, x: int, back: bool) -> int:
        a, b = divmod(x, self.right)
        for turn in (range(ROUNDS)[::-1] if back else range(ROUNDS)):
            sign = -1 if back else 1
            if turn % 2:
                b = (b + sign * self._noise(turn, a)) % self.right
            else:
                a = (a + sign * self._noise(turn, b)) % self.left
        return a * self.right + b

    def __call__(self, x: int, back: bool = False) -> int:
        """The number that ``x`` moves to; ``back`` undoes it."""
        while True:  # values between size and left * right are passed through until one fits
            x = self._pass(x, back)
            if x < self.size:
                return x


def luhn_digit(digits: str) -> int:
    """The digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def is_card(digits: str) -> bool:
    """Whether the check digit is right; zeros alone and four years in a row are no card."""
    return (luhn_digit(digits[:-1]) == int(digits[-1]) and digits.strip("0") != ""
            and not re.fullmatch("(?:(?:19|20)[0-9]{2}){4}", digits))


def _card_runs(groups: list[int]) -> list[tuple[int, int, int]]:
    """``(rank, start, end)``: where 13 to 19 digits of neighbouring groups may be a card number, the likeliest first.

    ``groups`` holds the number of digits of each. Rank 0 is 4-4-4-4-3, which
    goes before 4-4-4-4 if the number starts with 6; 1 are the other usual
    notations, 2 any with four or more digits in all groups but the last, 3
    the longest runs of any groups, one behind the other. Not all runs of
    short groups are tried, for in a row of small numbers some have the right
    check digit by chance.
    """
    starts = [0, *accumulate(groups)]
    runs, free = [], 0
    for i in range(len(groups)):
        longest = 0
        for j in range(i + 1, len(groups) + 1):
            size = starts[j] - starts[i]
            if size > 19:
                break
            if size < 13:
                continue
            longest, sizes = j, groups[i:j]
            if sizes == [4, 4, 4, 4, 3]:
                runs.append((0, starts[i], starts[j]))
            if len(sizes) == 1 or sizes in ([4, 4, 4, 4], [4, 6, 5], [4, 6, 4]):
                runs.append((1, starts[i], starts[j]))
            elif min(sizes[:-1]) >= 4:
                runs.append((2, starts[i], starts[j]))
        if i == free:
            if longest and (not runs or runs[-1][1:] != (starts[i], starts[longest])):
                runs.append((3, starts[i], starts[longest]))
            free = longest or i + 1
    return sorted(runs, key=lambda run: (run[0], run[1], -run[2]))


def _refill(template: str, digits: str) -> str:
    """The template with its digits replaced one after the other."""
    new = iter(digits)
    return re.sub("[0-9]", lambda _: next(new), template)


_DAYS = range(datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal())
_LATE_DAYS = [d for d in _DAYS if datetime.date.fromordinal(d).day > 12]
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Pseudonyms:
    """Replaces the personal data of texts, or puts it back, under one key."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back
        self.permutations: dict[tuple[int, str], Permutation] = {}

    def move(self, x: int, size: int, purpose: str) -> int:
        if (size, purpose) not in self.permutations:
            self.permutations[size, purpose] = Permutation(self.key, size, purpose)
        return self.permutations[size, purpose](x, self.back)

    def number(self, digits: str, purpose: str) -> str:
        return str(self.move(int(digits), 10 ** len(digits), purpose)).zfill(len(digits))

    def cards(self, numbers: str) -> list[tuple[int, int, str]]:
        """``(start, end, new)`` for the card numbers in neighbouring groups of digits.

        Where other digits stand beside a card number, a few pseudonyms would
        make a different part look like one. They are passed over, so that
        every text can be turned back.
        """
        at = [i for i, c in enumerate(numbers) if c not in " -"]
        digits = [numbers[i] for i in at]
        taken = bytearray(len(digits))
        chosen, refused = [], defaultdict(list)

        def valid(run: tuple[int, int, int]) -> bool:
            rank, a, b = run
            return (rank > 0 or digits[a] == "6") and is_card("".join(digits[a:b]))

        for run in _card_runs([len(g) for g in re.split("[ -]", numbers)]):
            _, a, b = run
            if not any(taken[a:b]):
                if valid(run):
                    chosen.append(run)
                    taken[a:b] = b"1" * (b - a)
                else:
                    refused[a].append(run)
        for run in reversed(chosen) if self.back else chosen:
            _, a, b = run
            beside = [r for start in range(a - 18, b) for r in refused.get(start, ()) if r[2] > a]
            while True:
                # The first digit names the kind of card and stays.
                new = digits[a] + self.number("".join(digits[a + 1:b - 1]), "card" + digits[a])
                digits[a:b] = new + str(luhn_digit(new))
                if valid(run) and not any(map(valid, beside)):
                    break
        return [(at[a], at[b - 1] + 1, _refill(numbers[at[a]:at[b - 1] + 1], "".join(digits[a:b])))
                for _, a, b in chosen]

    def phone(self, m: re.Match) -> str | None:
        """Area codes and exchanges that both start with 2 to 9 move among themselves, and so do all others."""
        a, b, c = int(m["area"]), int(m["exchange"]), int(m["line"])
        if a >= 200 and b >= 200:
            x = ((a - 200) * 800 + b - 200) * 10_000 + c
            x, line = divmod(self.move(x, 6_400_000_000, "phone"), 10_000)
            a, b = (part + 200 for part in divmod(x, 800))
        else:
            # 200 area codes with 1000 exchanges each, then 800 with 200.
            x = a * 1000 + b if a < 200 else 200_000 + (a - 200) * 200 + b
            x, line = divmod(self.move(x * 10_000 + c, 3_600_000_000, "other phone"), 10_000)
            a, b = divmod(x, 1000) if x < 200_000 else divmod(x - 200_000 + 200 * 200, 200)
        country = re.sub("[^0-9]", "", m["country"] or "")
        return _refill(m[0], f"{country}{a:03d}{b:03d}{line:04d}")

    def social(self, m: re.Match) -> str | None:
        """Areas 001 to 665 and 667 to 899, groups from 01, serials from 0001."""
        area, group, serial = map(int, m[0].split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        x = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        x, serial = divmod(self.move(x, 898 * 99 * 9999, "social"), 9999)
        area, group = divmod(x, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def address(self, m: re.Match) -> str | None:
        """Each part keeps its number of digits; loopback and unset addresses stay."""
        parts = m[0].split(".")
        if any(int(p) > 255 or p != str(int(p)) for p in parts) or int(parts[0]) in (0, 127):
            return None
        # The first part has 1-9, 10-99 or 100-255 without 127; the others may be 0, too.
        ranges = [[v for v in range(k == 0, 256) if len(str(v)) == len(p) and (k or v != 127)]
                  for k, p in enumerate(parts)]
        x = size = 0
        for values, p in zip(ranges, parts, strict=True):
            x, size = x * len(values) + values.index(int(p)), max(1, size) * len(values)
        x = self.move(x, size, "address" + "".join(str(len(p)) for p in parts))
        new = []
        for values in reversed(ranges):
            x, k = divmod(x, len(values))
            new.append(str(values[k]))
        return ".".join(reversed(new))

    def date(self, m: re.Match) -> str | None:
        """A day from 1900 to 2099 becomes another in the same notation.

        The day comes before the month unless the second number is above 12;
        such a date moves only among those that show the same.
        """
        order = "ymd" if m["iso"] else "mdy" if int(m[0][3:5]) > 12 else "dmy"
        parts = dict(zip(order, map(int, re.findall("[0-9]+", m[0])), strict=True))
        days = _LATE_DAYS if order == "mdy" else _DAYS
        try:
            at = days.index(datetime.date(parts["y"], parts["m"], parts["d"]).toordinal())
        except ValueError:  # no such day, or outside the range
            return None
        new = datetime.date.fromordinal(days[self.move(at, len(days), "date" + order)])
        return _refill(m[0], new.strftime("".join({"y": "%Y", "m": "%m", "d": "%d"}[k] for k in order)))

    def mail(self, m: re.Match) -> str | None:
        """Letters and digits of the name move among letters and digits; the domain stays."""
        x, size, shape = 0, 1, []
        for c in m["name"]:
            kind = "0123456789" if c.isdigit() else _LETTERS if c in _LETTERS else _LETTERS.upper() if c.isalpha() else c
            x, size = x * len(kind) + kind.index(c), size * len(kind)
            shape.append(kind)
        x = self.move(x, size, "mail" + "".join(k[0] for k in shape) + m["domain"].lower())
        new = []
        for kind in reversed(shape):
            x, k = divmod(x, len(kind))
            new.append(kind[k])
        return "".join(reversed(new)) + m["domain"]


_PATTERNS: list[tuple[str, str, Callable[[Pseudonyms, re.Match], str | None]]] = [
    ("mail", r"(?<![\w.+-])(?P<name>[A-Za-z0-9][A-Za-z0-9._+-]*)(?P<domain>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
     Pseudonyms.mail),
    ("address", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])", Pseudonyms.address),
    ("date", r"(?<![\w./-])(?:(?P<iso>[0-9]{4}([-/.])[0-9]{2}\2[0-9]{2})|[0-9]{2}([-/.])[0-9]{2}\3[0-9]{4})(?![\w/-]|\.[0-9])",
     Pseudonyms.date),
    ("social", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", Pseudonyms.social),
    ("phone", r"(?<![\w+])(?P<country>\+?1[ .-]?)?(?P<open>\()?(?P<area>[2-9][0-9]{2})(?(open)\) ?|[ .-])"
              r"(?P<exchange>[2-9][0-9]{2})[ .-](?P<line>[0-9]{4})(?![\w])", Pseudonyms.phone),
    # After +1 or with brackets, any area code and exchange make a phone number.
    ("phone", r"(?<![\w+])(?=\+|(?:1[ .-]?)?\()(?P<country>\+?1[ .-]?)?(?P<open>\()?(?P<area>[0-9]{3})(?(open)\) ?|[ .-])"
              r"(?P<exchange>[0-9]{3})[ .-](?P<line>[0-9]{4})(?![\w])", Pseudonyms.phone),
]
_COMPILED = [(kind, re.compile(pattern, re.ASCII), make) for kind, pattern, make in _PATTERNS]
_HAS_DIGIT_OR_AT = re.compile("[0-9@]")
#: Groups of digits with one blank or hyphen between them, 13 digits or more.
_NUMBERS = re.compile(r"(?<![\w.-])(?=[0-9](?:[ -]?[0-9]){12})[0-9]+(?:[ -][0-9]+)*(?!\w)", re.ASCII)
KINDS = (*dict.fromkeys(kind for kind, _, _ in _PATTERNS), "card")


def replaced(text: str, pseudonyms: Pseudonyms) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many of each kind. What one kind has replaced no other touches."""
    found = []  # always in order, so that only the neighbours of a place can overlap it
    if _HAS_DIGIT_OR_AT.search(text):
        for kind, pattern, make in _COMPILED:
            if kind == "mail" and "@" not in text:
                continue
            for m in pattern.finditer(text):
                k = bisect.bisect(found, (m.start(),))
                if (k == 0 or found[k - 1][1] <= m.start()) and (k == len(found) or m.end() <= found[k][0]):
                    new = make(pseudonyms, m)
                    if new is not None:
                        found.insert(k, (m.start(), m.end(), new, kind))
        if _NUMBERS.search(text):
            parts, at = [], 0
            for a, b, _, _ in found:
                parts += [text[at:a], "_" * (b - a)]
                at = b
            for m in _NUMBERS.finditer("".join([*parts, text[at:]])):
                found += [(m.start() + a, m.start() + b, new, "card") for a, b, new in pseudonyms.cards(m[0])]
    if not found:
        return text, Counter()
    parts, at = [], 0
    for a, b, new, _ in sorted(found):
        parts += [text[at:a], new]
        at = b
    return "".join([*parts, text[at:]]), Counter(kind for *_, kind in found)


def pseudonymized(docs: DataFrame, key: bytes, text_col: str = "text", back: bool = False) -> DataFrame:
    """All rows and columns of ``docs``, the text with pseudonyms, and ``replaced``: how many values of each kind.

    ``back`` turns pseudonyms made with the same key into the values they
    stand for. A null text stays null and an empty one empty, with nothing
    replaced. Repeated rows are treated alike. A column of the name
    ``replaced``, in any case, is itself replaced. An empty table gives an
    empty result. Long texts are searched whole, in time that grows with them.
    """
    rows = docs.select([c for c in docs.columns if c.lower() != "replaced"])
    names = rows.columns
    at = names.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonyms(key, back)
        for batch in batches:
            made = [(None, Counter()) if t is None else replaced(t, own) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in made], pa.string())
            counts = pa.array([list(n.items()) for _, n in made], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, counts], [*names, "replaced"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(replace, f"{schema}, replaced map<string, int>")
