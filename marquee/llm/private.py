"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as native column expressions.  A pattern's matches come from
``regexp_extract_all``; their places follow from the lengths of the pieces that
``split`` leaves between the same matches.  No pattern can restart inside a run
that it has already scanned, so the time is in proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load

_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (c, i) ->
    if(i % 2 = 0, int(c), int(c) * 2 - if(int(c) > 4, 9, 0))), 0, (a, x) -> a + x) % 10 = 0"""
_MOD_97 = """aggregate(split(concat(substr(replace(m, ' ', ''), 5), substr(m, 1, 4)), ''), 0, (a, c) ->
    if(c between '0' and '9', a * 10 + int(c), a * 100 + ascii(c) - 55) % 97) = 1"""


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``valid`` is SQL over a match ``m``.  A span scores ``score``, and ``lift``
    more where ``context`` matches the 40 characters before it or 20 after it.
    """

    name: str
    pattern: str
    valid: str = "true"
    score: float = 1.0
    context: str = ""
    lift: float = 0.0


#: Kinds that are always reported when valid, in the order in which equal starts are listed.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(m, '[.]'), p -> coalesce(try_cast(p as int), 256) <= 255)",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", f"length({_DIGITS}) between 12 and 19 and {_LUHN}"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15"),
)
#: Kinds that need a checksum or a telling word nearby.
FURTHER_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        _MOD_97,
        score=0.8,
        context=r"iban|account|konto|cuenta|compte",
        lift=0.2,
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "substr(m, 1, 3) not in ('000', '666') and substr(m, 1, 1) <> '9' and substr(m, 5, 2) <> '00'",
        score=0.3,
        context=r"ssn|social security|tax id",
        lift=0.5,
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9])[0-9a-f]{16,}+(?![A-Za-z0-9])",
        score=0.2,
        context=r"token|password|passwd|secret|api.?key",
        lift=0.6,
    ),
)


#: Matches whose places are found together; a list is copied for each match that joins it.
BLOCK = 200


def _proposals(matches: str, gaps: str, kind: Kind, order: int) -> str:
    """SQL for the valid matches with their places, as structs in text order.

    Works through blocks of matches, so that time grows with their number alone.
    """
    span = f"""named_struct('start', inner.at + length(x.gap), 'order', {order}, 'kind', '{kind.name}',
        'end', inner.at + length(x.gap) + length(x.m), 'm', x.m)"""
    valid = kind.valid.replace("(m,", "(s.m,").replace("substr(m", "substr(s.m")
    none = "cast(array() as array<struct<start: int, `order`: int, kind: string, `end`: int, m: string>>)"
    block = f"""aggregate(slice(pairs, 1 + {BLOCK} * number, {BLOCK}), named_struct('at', acc.at, 'spans', {none}),
        (inner, x) -> named_struct('at', inner.at + length(x.gap) + length(x.m), 'spans', array_append(inner.spans, {span})),
        inner -> named_struct('at', inner.at, 'blocks', array_append(acc.blocks, filter(inner.spans, s -> {valid}))))"""
    every = f"""aggregate(sequence(0, size(pairs) div {BLOCK}), named_struct('at', 0, 'blocks', array({none})),
        (acc, number) -> {block}, acc -> flatten(acc.blocks))"""
    # A name in a lambda stands for a value; written out, the pairs would be made anew for every block.
    pairs = f"zip_with(slice({gaps}, 1, size({matches})), {matches}, (gap, m) -> named_struct('gap', gap, 'm', m))"
    return f"transform(array({pairs}), pairs -> {every})[0]"


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + FURTHER_KINDS, least_score: float = 0.5
) -> DataFrame:
    """Add ``personal_data``: an array of ``(start, order, kind, end, score)`` by start, then by order of ``kinds``.

    Places count characters from 0, the end excluded.  Matches of one kind never
    overlap; those of different kinds may.  A null or empty text has none.
    """
    body = f"_{text}_body"
    out = docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
    out = out.withColumns({f"_m{i}": F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)) for i, k in enumerate(kinds)})
    found = []
    for i, k in enumerate(kinds):
        gaps = F.when(F.size(f"_m{i}") > 0, F.split(F.col(body), k.pattern, -1)).otherwise(F.array(F.lit("")))
        out = out.withColumn(f"_g{i}", gaps)
        around = f"lower(concat(substr({body}, greatest(s.start - 39, 1), least(s.start, 40)), ' ', substr({body}, s.`end` + 1, 20)))"
        score = f"{k.score}D" + (f" + if({around} rlike '{k.context}', {k.lift}D, 0D)" if k.context else "")
        found.append(
            f"""filter(transform({_proposals(f'_m{i}', f'_g{i}', k, i)}, s -> named_struct('start', s.start,
            'order', s.`order`, 'kind', s.kind, 'end', s.`end`, 'score', {score})), s -> s.score >= {least_score}D)"""
        )
    out = out.withColumn("personal_data", F.expr(f"array_sort(concat({', '.join(found)}))"))
    return out.drop(body, *(f"_{c}{i}" for i in range(len(kinds)) for c in "mg"))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in every document."""
    docs = find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["order"] < len(BASE_KINDS))
    counts = [F.expr(f"size(filter(personal_data, s -> s.kind = '{k.name}'))").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
