"""Finds personal data: strict patterns, and boosted trees that judge looser candidates.

Base patterns with checks (address parts, check digits, digit counts) find
e-mail and IP addresses, card and phone numbers. Generators with high recall
propose more spans, which may overlap. Boosted trees score these by their format
and by what stands before them. They are trained on the candidates of all
documents, where those that hold a base span count as personal data, and so do base
spans rewritten in other forms: "(at)" in an address, a phone number without its
country code. A span is taken if its score passes its generator's threshold,
calibrated on the candidates of a third of the texts, from which no tree learns.

Everything runs as SQL expressions inside the scan's tasks: the trained trees
become nested CASE expressions over a candidate's features. Texts are handled
piece by piece, so that time grows with their length and no more. Pieces end
where no pattern can go on, so none of them cuts a match.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Base patterns. A match can't begin inside a run of its first characters, so the look-behinds only save attempts;
#: possessive repetition keeps long texts from exhausting the stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: Candidate patterns: what could be an address or a number of a person, written in other ways.
ADDRESS = r"[\p{L}\p{N}._%+-]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[\p{L}\p{N}.-]{2,}+"
NUMBER = r"(?<![\p{L}0-9])\+?[(]?[0-9][0-9\x20().-]{5,38}[0-9](?![\p{L}0-9])"

#: Some 2,000 characters, up to one that no pattern holds or to a space after a letter and before no bracket.
PIECE = r"(?s).{2000}.*?(?:[^\p{L}\p{N}._%+@\x20()\[\]-]|(?<=[^\s0-9().\[\]-])\x20(?![\[(]))|.+"

TREES = 12
DEPTH = 3
#: More than a feature has values, so that the trees may split at each of them.
BINS = 1024
#: Share of taken candidates that must hold a base span, among those that set the thresholds.
MIN_PRECISION = 0.95
CONTEXT = 12

_SPAN = "struct<start: int, end: int, text: string, before: string>"
_FOUND = "struct<start: int, place: int, end: int, kind: string>"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _by_piece(text: Column, find: Callable[[Column], Column]) -> Column:
    """What ``find`` gives for each piece of a text, with places in the whole text, by start and then kind."""
    def add(state: Column, piece: Column) -> Column:
        moved = F.transform(find(piece), lambda span: F.struct(
            (span["start"] + state["end"]).alias("start"), span["place"].alias("place"), (span["end"] + state["end"]).alias("end"), span["kind"].alias("kind")))
        return F.struct((state["end"] + F.length(piece)).alias("end"), F.concat(state["found"], F.array(moved)).alias("found"))

    nothing = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as array<array<{_FOUND}>>)").alias("found"))
    return F.array_sort(F.flatten(F.aggregate(_pieces(text), nothing, add, lambda state: state["found"])))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: place in code points, the text, and what stands before it."""
    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("text"),
                        F.right(part["gap"], F.lit(CONTEXT)).alias("before"))
        return F.when(part["match"].isNull(), state) \
            .otherwise(F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans")))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    parts = parts.cast("array<struct<gap: string, match: string>>")
    empty = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))
    return F.aggregate(parts, empty, add, lambda state: state["spans"])


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _base(text: Column, place: int, kind: str, pattern: str, needs: str) -> Column:
    """Valid matches of one kind; texts without a character that the kind needs are not searched."""
    valid = F.filter(_matches(text, pattern), lambda span: _valid(kind, span["text"]))
    spans = F.transform(valid, lambda span: F.struct(span["start"].alias("start"), F.lit(place).alias("place"),
                                                     span["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(needs), spans).otherwise(F.expr(f"cast(array() as array<{_FOUND}>)"))


def _base_in(piece: Column) -> Column:
    return F.concat(_base(piece, 0, "email", EMAIL, "@"), _base(piece, 1, "ip", IP, r"[0-9]\.[0-9]"),
                    _base(piece, 2, "card", CARD, "[0-9]"), _base(piece, 3, "phone", PHONE, r"\+[0-9]"))


def base_spans(text: Column) -> Column:
    """Valid matches of the base patterns, by start and then kind."""
    return _by_piece(text, _base_in)


#: What the trees see of a candidate. None of it repeats the checks of the base patterns.
FEATURES = {
    "length": lambda span: F.length(span["text"]),
    "digits": lambda span: F.length(F.regexp_replace(span["text"], "[^0-9]", "")),
    "letters": lambda span: F.length(F.regexp_replace(span["text"], "[^A-Za-z]", "")),
    "blanks": lambda span: F.length(F.regexp_replace(span["text"], r"[^\x20]", "")),
    "dots": lambda span: F.length(F.regexp_replace(span["text"], r"[^.]", "")),
    "dashes": lambda span: F.length(F.regexp_replace(span["text"], "[^-]", "")),
    "brackets": lambda span: F.length(F.regexp_replace(span["text"], r"[^()\[\]]", "")),
    "plus": lambda span: F.startswith(span["text"], F.lit("+")).cast("int"),
    "after_word": lambda span: span["before"].rlike(r"\p{L}[\p{L}.,;:]?\x20$").cast("int"),
    "after_sign": lambda span: span["before"].rlike(r"[^\s\p{L}.,]\s*$").cast("int"),
    "after_digit": lambda span: span["before"].rlike(r"[0-9]").cast("int"),
    "after_label": lambda span: F.lower(span["before"]).rlike(r"(?:mail|phone|tel|call|card|contact|fax|mobil)\W*$").cast("int"),
}


def _proposed(text: Column, name: str, pattern: str, needs: str) -> Column:
    spans = F.transform(_matches(text, pattern), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(name).alias("generator"),
        F.array(*[feature(span).cast("double") for feature in FEATURES.values()]).alias("features")))
    none = F.expr("cast(array() as array<struct<start: int, end: int, generator: string, features: array<double>>>)")
    return F.when(text.rlike(needs), spans).otherwise(none)


def candidates(text: Column) -> Column:
    """Spans that the generators propose, with their features."""
    return F.concat(_proposed(text, "address", ADDRESS, r"@|[\[(]at[\])]"), _proposed(text, "number", NUMBER, "[0-9]"))


def _overlaps(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda other: (other["start"] < span["end"]) & (other["end"] > span["start"]))


def _labelled(spans: Column, is_personal: Callable[[Column], Column]) -> Column:
    return F.transform(spans, lambda span: F.struct(span["generator"].alias("generator"), span["features"].alias("features"),
                                                    is_personal(span).cast("double").alias("label")))


def _rewritten(piece: Column) -> Column:
    """Candidates that hold an address or phone number of the piece in another form, behind what stood before it."""
    def proposed(kind: str, pattern: str, needs: str, old: str, new: str) -> Column:
        matches = F.filter(_matches(piece, pattern), lambda span: _valid(kind, span["text"]))
        forms = F.transform(matches, lambda span: F.struct(F.length(span["before"]).alias("from"), F.concat(
            span["before"], F.regexp_replace(span["text"], old, new)).alias("text")))
        found = F.flatten(F.transform(forms, lambda form: F.filter(candidates(form["text"]), lambda span: span["end"] > form["from"])))
        return F.when(piece.rlike(needs), _labelled(found, lambda span: F.lit(True)))

    none = F.expr("cast(array() as array<struct<generator: string, features: array<double>, label: double>>)")
    return F.concat(F.coalesce(proposed("email", EMAIL, "@", "@", " (at) "), none),
                    F.coalesce(proposed("phone", PHONE, r"\+[0-9]", r"^\+[0-9]{1,3}[\x20.-]*", ""), none))


def _tree_column(lines: list[str], features: Column) -> Column:
    """A tree's printed form as a CASE expression; takes the lines that it uses."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    place, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_column(lines, features)
    lines.pop(0)
    high = _tree_column(lines, features)
    return F.when(F.get(features, F.lit(int(place))) <= float(limit), low).otherwise(high)


def counted_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """The labelled candidates of all documents, those that look alike to the trees counted in ``n``.

    ``part`` (0 to 2) depends on the text alone, so copies of a text share it.
    """
    value = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(value.alias("text"), F.pmod(F.xxhash64(value), F.lit(3)).alias("part")).where(F.col("text").rlike("[0-9@]"))
    pieces = texts.select("part", F.explode(_pieces(F.col("text"))).alias("piece"))
    labelled = pieces.select("part", F.explode(_with(_base_in(F.col("piece")), lambda base: F.concat(
        _labelled(candidates(F.col("piece")), lambda span: _overlaps(span, base)), _rewritten(F.col("piece"))))).alias("span"))
    return labelled.select("part", "span.*").groupBy("generator", "features", "part", "label").agg(F.count("*").alias("n"))


def fit(docs: DataFrame, text: str = "text") -> dict:
    """Trees as text and a threshold for each generator, from the candidates of all documents.

    Without candidates of both sorts there is nothing to learn, and no
    candidate will be taken. A generator that never reaches the precision
    asked for has no threshold and adds nothing.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    rows = counted_candidates(docs, text).checkpoint()
    training = rows.where("part > 0").select(array_to_vector("features").alias("features"), "label", F.col("n").cast("double").alias("n"))
    if training.select("label").distinct().count() < 2:
        return {"trees": [], "thresholds": {}}
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, weightCol="n", seed=3).fit(training)
    trees = [(float(weight), tree.toDebugString.strip().split("\n")[1:]) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]
    scored = rows.where("part = 0").select("generator", "label", "n", F.round(_score(trees, F.col("features")), 2).alias("score"))
    found: dict[str, list] = {}
    for name, score, n, true in scored.groupBy("generator", "score").agg(F.sum("n"), F.sum(F.col("n") * F.col("label"))).orderBy(F.desc("score")).collect():
        levels = found.setdefault(name, [(None, 0, 0)])
        levels.append((score, levels[-1][1] + n, levels[-1][2] + true))
    good = {name: [score for score, n, true in levels[1:] if true >= MIN_PRECISION * n] for name, levels in found.items()}
    return {"trees": trees, "thresholds": {name: min(scores) for name, scores in good.items() if scores}}


def _score(trees: list[tuple[float, list[str]]], features: Column) -> Column:
    return sum((F.lit(weight) * _tree_column(list(lines), features) for weight, lines in trees), F.lit(0.0))


def _spans_in(model: dict) -> Callable[[Column], Column]:
    """Base spans of a piece, and the candidates that the trees take and that touch none."""
    if not model["thresholds"]:
        return _base_in

    def taken(span: Column) -> Column:
        limit = F.coalesce(*[F.when(span["generator"] == name, F.lit(float(level))) for name, level in model["thresholds"].items()])
        return F.round(_score(model["trees"], span["features"]), 2) >= limit

    def more(piece: Column, base: Column) -> Column:
        return F.transform(F.filter(candidates(piece), lambda span: ~_overlaps(span, base) & taken(span)), lambda span: F.struct(
            span["start"].alias("start"), F.when(span["generator"] == "address", len(KINDS)).otherwise(len(KINDS) + 1).alias("place"),
            span["end"].alias("end"), span["generator"].alias("kind")))

    return lambda piece: _with(_base_in(piece), lambda base: F.concat(base, more(piece, base)))


def find(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (start, place, end, kind), places in code points, end exclusive.

    ``spans`` holds all of ``base``, and the candidates that the trees take
    and that touch no base span; their kind is their generator's name. Order
    is by start, then kind. Null and empty texts have none. Input columns of
    these names give way to the results.
    """
    spans = _by_piece(F.coalesce(docs[text], F.lit("")), _spans_in(fit(docs, text)))
    rows = docs.select(*[docs[name] for name in docs.columns if name not in ("base", "spans")], spans.alias("spans"))
    return rows.select(*[name for name in rows.columns if name != "spans"], F.filter("spans", lambda span: span["place"] < len(KINDS)).alias("base"), "spans")


def redact(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; other texts stay as they are.

    Of spans that overlap, the one that begins first gives the name, and the
    text up to the end of the last goes.
    """
    find_in = _spans_in(fit(docs, text))

    def cut(piece: Column, state: Column, span: Column) -> Column:
        gap = F.substring(piece, state["end"] + 1, span["start"] - state["end"])
        return F.when(span["start"] < state["end"], F.struct(F.greatest(state["end"], span["end"]).alias("end"), state["parts"].alias("parts"))) \
            .otherwise(F.struct(span["end"].alias("end"), F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]")))).alias("parts")))

    def clean(piece: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<string>)").alias("parts"))
        return F.aggregate(F.array_sort(find_in(piece)), start, lambda state, span: cut(piece, state, span), lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substring(piece, state["end"] + 1, F.length(piece))))

    redacted = F.array_join(F.transform(_pieces(docs[text]), clean), "").alias(text)
    return docs.select(*[redacted if name == text else docs[name] for name in docs.columns])
