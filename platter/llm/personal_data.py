"""Personal data: known formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are recognised by format. These seeds then
teach contexts: the two words before an entity form a pattern. Other strings with several digits
that follow the same patterns are candidates. Patterns and strings score each other in turn along
the graph that links them, and candidates whose patterns prove reliable are reported as well.
Everything runs as built-in column expressions, joins and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.llm.common import bind, table
from platter.session import stored

KINDS = ["email", "ip", "card", "phone", "context"]
_LOCAL = "[A-Za-z0-9._%+-]"
#: Repetitions that never need to give anything back are possessive, and addresses are tried only
#: where one can begin, so that very long words and numbers take linear time and a flat stack.
_FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_CANDIDATE = r"(?<![A-Za-z0-9@._/+-])(?=[A-Za-z._/-]*+[0-9])[A-Za-z0-9][A-Za-z0-9._/-]{5,}+"
#: The last two words before an entity, whatever their length, and one mark such as a bracket.
_BEFORE = r"(?<!\S)\S++\s++\S++\s++\S?\z"
_CONTEXT = r"^(\S++\s++\S++)\s++\S?\z"


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs: start and end in characters, value, and the text before."""

    def placed(values: Column) -> Column:
        def place(between: Column) -> Column:
            step = lambda done, i: bind(
                done["at"] + F.length(between[i]),
                lambda start: F.struct(
                    (start + F.length(values[i])).alias("at"),
                    F.concat(
                        done["out"],
                        F.array(
                            F.struct(
                                start.alias("start"),
                                (start + F.length(values[i])).alias("end"),
                                values[i].alias("value"),
                                F.regexp_extract(between[i], _BEFORE, 0).alias("before"),
                            )
                        ),
                    ).alias("out"),
                ),
            )
            zero = F.struct(F.lit(0).alias("at"), none.alias("out"))
            return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), zero, step, lambda done: done["out"])

        return F.when(F.size(values) == 0, none).otherwise(bind(F.split(text, pattern, -1), place))

    none = F.lit("[]").cast("string")
    none = F.from_json(none, "array<struct<start:int,end:int,value:string,before:string>>")
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True when the digits pass the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
    "card": lambda v: bind(_digits(v), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def known_entities(text: Column) -> Column:
    """Entities in a known format as structs (start, kind, end, value, before), by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    found = []
    for number, (kind, pattern) in enumerate(_FORMATS.items()):
        needed = F.contains(text, F.lit(_NEEDS[kind])) if _NEEDS[kind] else F.lit(True)
        placed = matches(F.when(needed, text).otherwise(""), pattern)
        found.append(F.transform(F.filter(placed, _is_valid(kind)), _entity(number)))
    return F.sort_array(F.concat(*found))


def _is_valid(kind: str):
    return lambda m: _VALID[kind](m["value"])


def _entity(number: int):
    return lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")
    )


def _scored(edges: DataFrame, rounds: int) -> DataFrame:
    """``(value, score)`` after letting patterns and values score each other.

    Seeds keep score 1. A pattern's score is the mean of its values, held down while it has few; a
    candidate's is the best of its patterns. ``edges``: pattern, value, seed; each pair once.
    """
    values = edges.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(rounds):
        patterns = edges.join(values, "value").groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 2)).alias("trust"))
        scored = edges.join(patterns, "pattern").groupBy("value").agg(
            F.when(F.max("seed") == 1, F.lit(1.0)).otherwise(F.max("trust")).alias("score")
        )
        values = stored(scored, "scores")
    return values


def find_personal_data(docs: DataFrame, text_col: str = "text", least_score: float = 0.7, rounds: int = 3) -> DataFrame:
    """``docs`` without the text, with ``entities``: structs (start, kind, end), kind indexing KINDS.

    Repeated rows are searched alike; null and empty texts hold nothing. A column already named
    ``entities`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = F.transform(matches(text, _CANDIDATE), _entity(KINDS.index("context")))
    keep = [F.col(c) for c in docs.columns if c not in (text_col, "entities")]
    has_digit = text.rlike("[0-9]")
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,before:string>>")
    searched = docs.select(
        F.struct(*keep).alias("_row"),
        F.monotonically_increasing_id().alias("_id"),
        F.when(has_digit | F.contains(text, F.lit("@")), known_entities(text)).otherwise(nothing).alias("_known"),
        F.when(has_digit, others).otherwise(nothing).alias("_others"),
    )
    searched = stored(searched, "entities")
    overlaps = lambda c: F.exists("_known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    digits = lambda c: F.length(_digits(c["value"])) >= 5
    new = F.filter("_others", lambda c: digits(c) & ~overlaps(c))
    entities = searched.select("_id", F.explode(F.concat("_known", new)).alias("e")).select(
        "_id",
        "e.start",
        "e.end",
        "e.value",
        (F.col("e.kind") < KINDS.index("context")).cast("int").alias("seed"),
        F.lower(F.regexp_extract("e.before", _CONTEXT, 1)).alias("pattern"),
    )
    edges = stored(entities.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "contexts")
    accepted = _scored(edges, rounds).where(F.col("score") >= least_score)
    context = F.struct("start", F.lit(KINDS.index("context")).alias("kind"), "end")
    more = entities.where("seed = 0").join(accepted, "value").groupBy("_id").agg(F.collect_list(context).alias("_more"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    known = F.transform("_known", lambda k: F.struct(k["start"].alias("start"), k["kind"].alias("kind"), k["end"].alias("end")))
    return searched.join(more, "_id", "left").select(
        "_row.*", F.sort_array(F.concat(known, F.coalesce("_more", none))).alias("entities")
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the known formats, and every span found.

    Spans read ``kind:start:end`` in characters, end exclusive.
    """
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda e: F.concat_ws(":", names[e["kind"]], e["start"], e["end"])), ",")
    kinds = F.transform("entities", lambda e: e["kind"])
    known = F.filter("entities", lambda e: e["kind"] < KINDS.index("context"))
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(_FORMATS)),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("entities")).alias("spans"),
    )
