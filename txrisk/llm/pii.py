"""Finding personal data: patterns propose spans, checksums confirm them, and
context words nearby adjust the score.

Each pattern starts and ends only where a match can, and takes runs of
characters as a whole, so the time stays in proportion to the text even for
long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_BONUS = 0.4
#: The shortest match, ``a@b.c``; it limits how many matches lie within the context.
SHORTEST_MATCH = 5
#: Matches whose spans are collected in one array before all are joined.
BLOCK_MATCHES = 256

#: Characters of an IBAN by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _ip_parts_fit(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _card_checks(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _phone_length_fits(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _iban_checks(match: Column) -> Column:
    """The country code and check digits go to the end, letters count as 10 to
    35, and the number leaves 1 when divided by 97."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) >= 65
        return (F.when(letter, rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97).cast("int")

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


def _iban_pattern() -> str:
    """Ends where the country's numbers do, so a word that follows isn't taken
    for a part; other countries' numbers have any length."""
    forms = []
    for length, codes in IBAN_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{last}")
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` holds for a confirmed span without
    context words; ``context`` is a pattern of such words."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        # after a match the next one may begin inside a run of these characters
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.6,
        "mail|contact|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip_parts_fit,
        0.6,
        r"\bip\b|address|adresse|host|server",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        _card_checks,
        0.6,
        "card|credit|debit|visa|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _phone_length_fits,
        0.6,
        "phone|call|mobile|telefon|t[ée]l|fax|m[óo]vil",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        _iban_checks,
        0.6,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # nothing confirms these digits but the words around them
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: F.lit(True),
        0.3,
        r"\bssn\b|social security|national id|tax id",
    ),
)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, min_score: float = 0.5) -> DataFrame:
    """Add ``personal_data``: an array of (start, kind_rank, end, kind, score)
    in order of start, then kind as listed in ``kinds``.

    Offsets count characters (code points) of ``text``; the end is exclusive.
    Matches of one kind don't overlap, those of different kinds may. Spans
    scoring below ``min_score`` are left out. A null or empty text has none,
    and an existing column of the added name is replaced.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    matched = docs.select(row.alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text")).select(
        "row", "text", *[F.regexp_extract_all("text", F.lit(k.pattern), 0).alias(k.name) for k in kinds]
    )
    gaps = [F.when(F.size(k.name) > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_gaps") for k in kinds]
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "personal_data"]
    # each step is a column of its own, which Spark computes once
    found = matched.select("row", *[k.name for k in kinds], *gaps)
    found = found.select("row", *[_blocks(k).alias(k.name) for k in kinds])
    found = found.select("row", *[k.name for k in kinds], *[_block_starts(k).alias(f"{k.name}_starts") for k in kinds])
    joined = F.array_sort(F.flatten(F.filter(F.array(*[_spans(k, i, min_score) for i, k in enumerate(kinds)]), F.isnotnull)))
    return found.select(*kept, joined.alias("personal_data"))


def _blocks(kind: Kind) -> Column:
    """What there is to know of each match of one kind, in blocks; null without
    matches. The context is the text around a match, other matches included."""
    gaps = F.col(f"{kind.name}_gaps")

    def piece(pieces: Column, i: Column) -> Column:
        return F.coalesce(F.get(pieces, i), F.lit(""))

    def before(i: Column) -> Column:
        reach = range(-(-CONTEXT_BEFORE // SHORTEST_MATCH), 0, -1)
        earlier = [p for n in reach for p in (piece(gaps, i - n), piece(F.col(kind.name), i - n))]
        text = F.when(F.char_length(gaps[i]) >= CONTEXT_BEFORE, gaps[i]).otherwise(F.concat(*earlier, gaps[i]))
        return F.right(text, F.lit(CONTEXT_BEFORE))

    def after(i: Column) -> Column:
        reach = range(1, -(-CONTEXT_AFTER // SHORTEST_MATCH) + 1)
        later = [p for n in reach for p in (piece(F.col(kind.name), i + n), piece(gaps, i + n + 1))]
        text = F.when(F.char_length(gaps[i + 1]) >= CONTEXT_AFTER, gaps[i + 1]).otherwise(F.concat(gaps[i + 1], *later))
        return F.left(text, F.lit(CONTEXT_AFTER))

    def step(match: Column, i: Column) -> Column:
        context = F.concat(before(i), F.lit("\n"), after(i))
        score = F.when(F.lower(context).rlike(kind.context), kind.score + CONTEXT_BONUS).otherwise(kind.score)
        return F.struct(
            F.char_length(gaps[i]).alias("gap"),
            F.char_length(match).alias("length"),
            kind.confirmed(match).alias("confirmed"),
            score.alias("score"),
        )

    starts = F.sequence(F.lit(0), F.size(kind.name) - 1, F.lit(BLOCK_MATCHES))
    matches = F.transform(starts, lambda i: F.slice(kind.name, i + 1, BLOCK_MATCHES))
    blocks = F.transform(matches, lambda block, b: F.transform(block, lambda m, i: step(m, b * BLOCK_MATCHES + i)))
    return F.when(F.size(kind.name) > 0, blocks)


def _block_starts(kind: Kind) -> Column:
    """Where the text before the first match of each block begins."""

    def add(starts: Column, block: Column) -> Column:
        length = F.aggregate(block, F.lit(0), lambda total, s: total + s["gap"] + s["length"])
        return F.concat(starts, F.array(F.element_at(starts, -1) + length))

    return F.when(F.size(kind.name) > 0, F.aggregate(kind.name, F.array(F.lit(0)), add))


def _spans(kind: Kind, rank: int, min_score: float) -> Column:
    """The confirmed spans of one kind. Arrays grow within a block only, so the
    time stays in proportion to the number of matches."""

    def add(done: Column, s: Column) -> Column:
        start = done["end"] + s["gap"]
        end = start + s["length"]
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("kind_rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            s["score"].alias("score"),
        )
        valid = s["confirmed"] & (s["score"] >= min_score)
        spans = F.when(valid, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    nothing = F.array().cast("array<struct<start:int,kind_rank:int,end:int,kind:string,score:double>>")

    def of_block(block: Column, i: Column) -> Column:
        start = F.struct(F.get(F.col(f"{kind.name}_starts"), i).alias("end"), nothing.alias("spans"))
        return F.aggregate(block, start, add, lambda done: done["spans"])

    return F.flatten(F.transform(kind.name, of_block))
