"""Find and redact personal data in texts.

Generators propose spans for each kind with wide patterns; proposals of different kinds may
overlap.  E-mail addresses, IP addresses, card and phone numbers that pass their format
checks are always kept.  For the other kinds (secrets, bank accounts) boosted trees over
format and context features give a probability, and a threshold calibrated for precision on
held-out proposals decides.

The features are yes/no, so the trees are fitted on the table of feature combinations and
their label counts over all documents, which has at most ``2 ** len(FEATURES)`` rows for each label.
Labels come from the checks and, for secrets, from the value itself: machines issue values in
which letters and digits alternate, and people put digits into passwords.  A value counts as a
true secret only if a name before it says so too, so ``token: 4096`` and ``key: chapter7`` are
none.  The trees see neither names nor alternation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

# A pattern finds the leftmost spans that do not overlap; the look-behind only keeps a search
# from starting again inside a run that has already failed.
# whole names only: not "monkey", "author" or "tokens", but "api_key", "apikey" and "accessToken"
PASSWORD = r"(?:passw(?:or)?d|passphrase|pwd)"
NAME = (r"(?:(?<![A-Za-z])(?i:(?:api|access|auth|client|private|secret)?(?:token|key|secret|auth(?!or|en)|credentials?|"
        + PASSWORD + r"))|(?<=[a-z])(?:Token|Key|Secret|Password|Credentials?))(?![a-z])")
# a value after such a name may be short and hold any signs; the first look-behind is a cheap test
NAMED_VALUE = (r"(?<=[=:]\x20{0,2}[\"'`]?)(?<=" + NAME + r"[\w-]{0,16}[\"']?\x20{0,2}[=:]\x20{0,2}[\"'`]?)"
               r"[^\s\"'`=:][^\s\"'`]{2,}(?<![,;.)])")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": NAMED_VALUE + r"|(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}"
               r"(?:\x20?(?=[A-Z]*[0-9])[A-Z0-9]{1,4})?(?![A-Za-z0-9])",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:4]
NEEDS = {"email": "@", "phone": "+"}       # a sign without which a kind cannot occur
BYTE_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
NAMED = {"secret": r"(?i)(?:token|key|secret|auth|credential|" + PASSWORD + r")[\w-]*[\"']?\s*[=:]\s*[\"'`]?$",
         "account": r"(?i)(?:iban|account|konto|compte|cuenta)\W*$"}
# three changes between letters and digits
ALTERNATES = r"^(?:.*?(?:(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])).){3}"
CONTEXT_CHARS = 32
FEATURES = ["long", "hex", "assigned", "quoted", "lower", "upper", "many_digits", "spaced", "account", "base", "digit", "sign"]
ROUNDS = 30
LEARNING_RATE = 0.5
PRECISION = 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    back = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        value = F.substring(back, at, F.lit(1)).cast("int") * (2 - at % 2)
        return total + F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: Column, match: Column) -> Column:
    """Whether a proposal of a base kind passes its format check."""
    digits = _digits(match)
    return (F.when(kind == "email", F.lit(True))
            .when(kind == "ip", match.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False)))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(F.lit(False)))


def _found(text: Column, kind: str) -> Column:
    """All matches of one kind: the text before each since the last one, and the context."""
    pattern = PATTERNS[kind]
    need = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9=:]" if kind == "secret" else "[0-9]")
    both = F.array(F.struct(F.split(text, pattern, -1).alias("between"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")))
    spans = F.flatten(F.transform(both, lambda b: F.transform(b["match"], lambda match, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), F.length(F.get(b["between"], i)).cast("long").alias("gap"),
        match.alias("match"), F.right(F.get(b["between"], i), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get(b["between"], i + 1), F.lit(1)).alias("after")))))
    return F.when(need, spans).otherwise(F.array().cast(
        "array<struct<kind:string,number:int,gap:bigint,match:string,before:string,after:string>>"))


def _features(match: Column, before: Column, after: Column, kind: Column) -> Column:
    """The yes/no features as the bits of one number."""
    quote = "[\"'`]"
    tests = {
        "long": F.length(match) >= 32, "hex": match.rlike("^[0-9a-fA-F]+$"),
        "assigned": before.rlike(rf"[=:]\s*{quote}?$"), "quoted": before.rlike(f"{quote}$") & after.rlike(quote),
        "lower": match.rlike("[a-z]"), "upper": match.rlike("[A-Z]"),
        "many_digits": 4 * F.length(_digits(match)) >= F.length(match), "spaced": match.rlike(r"[\x20.()-]"),
        "account": kind == "account", "base": kind.isin(BASE_KINDS),
        "digit": match.rlike("[0-9]"), "sign": match.rlike("[^A-Za-z0-9\\s]")}
    total = F.lit(0)
    for bit, name in enumerate(FEATURES):
        total = total + tests[name].cast("int") * (1 << bit)
    return total


def _boost(mask: np.ndarray, yes: np.ndarray, all_: np.ndarray) -> list[tuple]:
    """Gradient boosting with trees of two levels: (first bit, (second bit, no, yes) by side)."""
    bits = (mask[:, None] >> np.arange(len(FEATURES)) & 1).astype(bool)
    score = np.zeros(len(mask))
    trees = []

    def split(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple:
        def gain(side: np.ndarray) -> tuple[float, float]:
            g, w = gradient[side].sum(), weight[side].sum() + 1.0
            return g * g / w, LEARNING_RATE * g / w
        options = [(gain(rows & ~bits[:, b]), gain(rows & bits[:, b]), b) for b in range(len(FEATURES))]
        low, high, bit = max(options, key=lambda o: o[0][0] + o[1][0])
        return low[0] + high[0], (bit, low[1], high[1])

    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = yes - all_ * p, all_ * p * (1 - p)
        best = max(((split(~bits[:, b], gradient, weight), split(bits[:, b], gradient, weight), b)
                    for b in range(len(FEATURES))), key=lambda o: o[0][0] + o[1][0])
        tree = (best[2], best[0][1], best[1][1])
        trees.append(tree)
        score += _apply(tree, bits)
    return trees


def _apply(tree: tuple, bits: np.ndarray) -> np.ndarray:
    first, low, high = tree
    leaf = [np.where(bits[:, bit], yes, no) for bit, no, yes in (low, high)]
    return np.where(bits[:, first], leaf[1], leaf[0])


def _chooser(proposals: DataFrame) -> Column:
    """Fit the trees on all proposals; returns whether a row's ``features`` are chosen."""
    held = F.pmod(F.xxhash64("match"), F.lit(5)) == 0
    rows = (proposals.groupBy("features", held.alias("held"))
            .agg(F.sum(F.col("label").cast("long")).alias("yes"), F.count("*").alias("n")).collect())
    fit = [r for r in rows if not r["held"]]
    if not any(r["yes"] for r in fit):
        return F.lit(False)
    columns = [np.array([r[c] for r in fit]) for c in ("features", "yes", "n")]
    trees = _boost(*columns)
    # the lowest score above which held-out proposals of the learned kinds are right often enough
    extra = [r for r in rows if r["held"] and not r["features"] >> FEATURES.index("base") & 1]
    extra = extra or [r for r in fit if not r["features"] >> FEATURES.index("base") & 1]
    if not extra:
        return F.lit(False)
    bits = (np.array([r["features"] for r in extra])[:, None] >> np.arange(len(FEATURES)) & 1).astype(bool)
    score = np.sum([_apply(tree, bits) for tree in trees], axis=0)
    order = np.argsort(-score)
    right = np.cumsum([extra[i]["yes"] for i in order]) / np.cumsum([extra[i]["n"] for i in order])
    last = np.r_[score[order][1:] < score[order][:-1], True]
    good = np.flatnonzero((right >= PRECISION) & last)
    if not len(good):
        return F.lit(False)
    total = F.lit(0.0)
    for first, low, high in trees:
        leaf = [F.when(F.getbit("features", F.lit(bit)) == 1, F.lit(float(yes))).otherwise(F.lit(float(no)))
                for bit, no, yes in (low, high)]
        total = total + F.when(F.getbit("features", F.lit(first)) == 1, leaf[1]).otherwise(leaf[0])
    return total >= F.lit(float(score[order][good[-1]]) - 1e-9)


def find_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read all texts once; returns (row, key, doc_id) of every document, and all chosen spans.

    Spans have row, kind, start and end (code points, end exclusive).  ``key`` is a hash of
    the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select("doc_id", text.alias("text"))
    proposed = F.when(F.col("text").rlike("[0-9@=:]"), F.concat(*(_found(F.col("text"), k) for k in KINDS)))
    read = staged(plain.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("key"),
                               "doc_id", proposed.alias("spans")), new_run_dir(docs.sparkSession, "personal_data"))
    kind, match = F.col("kind"), F.col("match")
    along = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(along)
    named = F.coalesce(*(F.when(kind == k, F.col("before").rlike(p)) for k, p in NAMED.items()), F.lit(False))
    chosen_by_hand = F.col("before").rlike(f"(?i){PASSWORD}\\W*$") & match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    true = named & F.when(kind == "secret", match.rlike(ALTERNATES) | chosen_by_hand).otherwise(match.rlike("[0-9]"))
    spans = (read.select("row", F.explode("spans").alias("s")).select("row", "s.*")
             .withColumns({"end": end, "base": _passes(kind, match),
                           "features": _features(match, F.col("before"), F.col("after"), kind)})
             .withColumns({"start": F.col("end") - F.length("match"), "label": F.col("base") | true}))
    spans = staged(spans.select("row", "kind", "start", "end", "base", "features", "label", F.xxhash64("match").alias("match")),
                   new_run_dir(docs.sparkSession, "personal_data"))
    chosen = F.col("base") | (~kind.isin(BASE_KINDS) & _chooser(spans))
    return read.select("row", "key", "doc_id"), spans.where(chosen).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text).

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the checked spans) and
    spans (all spans), each span written as ``kind:start:end``, ordered by start and kind.
    NULL and empty texts have none; repeated rows repeat; extra columns are ignored.
    """
    rows, spans = find_spans(docs)
    rank = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind"))
    listed = F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")))
    found = spans.groupBy("row").agg(listed.alias("list"), *(
        F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in BASE_KINDS))

    def joined(list_: Column) -> Column:
        return F.array_join(F.transform(list_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    none = F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>")
    whole = rows.join(found, "row", "left").withColumn("list", F.coalesce("list", none))
    return whole.select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(F.filter("list", lambda s: s["rank"] <= len(BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("list")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``docs`` (text, any other columns) by its kind, as ``[EMAIL]``.

    Overlapping spans become one replacement, named after the first.  Rows without personal
    data stay as they are, NULL texts included.
    """
    rows, spans = find_spans(docs)
    before = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    # equal texts have equal spans, so one row stands for all of them
    first = rows.groupBy("key").agg(F.min("row").alias("row"))
    reach = (spans.join(first, "row").withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
             .where(F.col("end") > F.col("reached"))
             .withColumn("tag", F.when(F.col("start") >= F.col("reached"), F.concat(F.lit("["), F.upper("kind"), F.lit("]")))
                         .otherwise(F.lit(""))))
    cuts = reach.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        F.greatest("start", "reached").alias("start"), "end", "tag"))).alias("cuts"))
    held = docs.select(F.struct(*docs.columns).alias("document"), F.col("text").cast("string"), F.xxhash64("text").alias("key"))
    signs = F.coalesce(F.col("text").rlike("[0-9@=:]"), F.lit(False))
    at = F.col("cuts")
    pieces = F.transform(at, lambda c, i: F.concat(c["tag"], F.substring(
        F.col("text"), (c["end"] + 1).cast("int"),
        (F.coalesce(F.get(at, i + 1)["start"], F.length("text").cast("long")) - c["end"]).cast("int"))))
    clean = F.concat(F.substring(F.col("text"), F.lit(1), at[0]["start"].cast("int")), F.array_join(pieces, ""))
    touched = held.where(signs).join(cuts, "key", "left").select(
        F.col("document").withField("text", F.when(at.isNotNull(), clean).otherwise(F.col("text"))).alias("document"))
    return touched.unionByName(held.where(~signs).select("document")).select("document.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
