"""Secrets in texts, with a random forest that sorts out false positives.

Long runs of key-like characters are candidates, and so are shorter values with any signs
that are assigned to a secret's name. Their features are length, how often the kind of
character changes, how much of them the corpus's own vocabulary covers, whether they are
part of a path, and the words before them. Every occurrence is judged; the best one
counts. The forest learns from labelled findings: given ones, or those whose form settles
the case (``settled``).

Everything runs in DataFrame and ML functions of Spark, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.operators.components import staged
from loanflow.session import work_dir

#: Characters before and after a candidate that are looked at.
AROUND = 40
#: Labelled findings that the forest learns from, and words of the dictionary, at most.
MOST_FINDINGS, MOST_WORDS = 20_000, 20_000

#: Forms of keys that providers document, and names that secrets are assigned to.
KEY_FORMS = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})$"
NAMES = "(?i:key|token|secret|passw(?:or)?d|pwd|credentials?|auth|bearer)"
SECRET_NAMES = NAMES + r"[\"']?\s*(?:[:=]|\s)\s*[\"']?$"
#: The start of a next assignment on the same line.
_NEXT = r"[&;,]\w{1,40}="
#: A value of 8 or more characters that is assigned to such a name, up to white space, a quote or the next assignment.
#: It is no address, and a closing bracket or punctuation mark after it is not part of it.
#: All repeats are possessive: others need the stack once per character. A run of closing marks is taken in one step.
ASSIGNED = (r"(?<=[:=\s\"'])(?=[^\s\"']{8})(?<=" + NAMES + r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?)(?!\w+://)"
            rf"(?:(?!{_NEXT})[^\s\"'.,;:)\]}}>]|(?:(?!{_NEXT})[.,;:)\]}}>])++(?![\s\"']|\z|{_NEXT}))++")
#: A candidate: such a value, or a long run of key-like characters.
CANDIDATE = f"(?:{ASSIGNED}|[A-Za-z0-9+/_-]{{16,}}+)"
#: The same with what stands before (1), itself (2) and what stands after (3).
IN_PLACE = rf"(?={CANDIDATE})(?<=([\s\S]{{{AROUND}}}|\A[\s\S]{{0,{AROUND - 1}}}))({CANDIDATE})(?=([\s\S]{{0,{AROUND}}}))"

FEATURES = ["length", "changes", "digits", "capitals", "coverage", "slashes", "in_path", "named", "assigned", "words_before"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of each text with what stands around it: row (a number of the text), doc_id, secret, before, after."""
    before, secret, after = (F.regexp_extract_all("text", F.lit(IN_PLACE), F.lit(group)) for group in (1, 2, 3))
    places = F.arrays_zip(before.alias("before"), secret.alias("secret"), after.alias("after"))
    return (docs.where(F.col("text").rlike(CANDIDATE)).withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.explode(F.array_distinct(places)).alias("place"))
            .select("row", "doc_id", "place.secret", "place.before", "place.after").where(F.length("secret") >= 8))


def _trigrams(word: str) -> Column:
    return F.expr(f"transform(sequence(1, greatest(length({word}) - 2, 1)), i -> lower(substring({word}, i, 3)))")


def dictionary(docs: DataFrame) -> DataFrame:
    """Letter triples of the corpus's most frequent words (at most 26 ** 3 rows)."""
    words = (docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("length(word) > 2")
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(MOST_WORDS))
    return words.select(F.explode(_trigrams("word")).alias("triple")).distinct()


def describe(found: DataFrame, triples: DataFrame) -> DataFrame:
    """Add the features to candidates."""
    own = found.select("secret").distinct()
    covered = (own.select("secret", F.explode(_trigrams("secret")).alias("triple"))
               .join(F.broadcast(triples.withColumn("known", F.lit(1))), "triple", "left")
               .groupBy("secret").agg(F.avg(F.coalesce("known", F.lit(0))).alias("coverage")))
    length = F.length("secret")
    runs = F.size(F.expr("regexp_extract_all(secret, '[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+', 0)"))
    count = lambda kind: F.length(F.regexp_replace("secret", f"[^{kind}]", "")) / length
    return found.join(covered, "secret").select(
        *found.columns, "coverage", length.cast("double").alias("length"), (runs / length).alias("changes"),
        count("0-9").alias("digits"), count("A-Z").alias("capitals"), count("/").alias("slashes"),
        (F.col("before").rlike(r"[./\\]$|://\S*$") | F.col("after").rlike(r"^[./\\]\w")).cast("double").alias("in_path"),
        F.col("before").rlike(SECRET_NAMES).cast("double").alias("named"),
        F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double").alias("assigned"),
        F.size(F.split(F.trim("before"), r"\s+")).cast("double").alias("words_before"))


def settled() -> Column:
    """1 or 0 where the form of a candidate settles whether it is a secret, null where it does not."""
    digit = F.col("secret").rlike("[0-9]")
    return (F.when(F.col("secret").rlike(KEY_FORMS), 1)
            .when((F.col("named") == 1) & digit & (F.col("coverage") < 0.5), 1)
            .when(~digit | F.col("secret").rlike("^[0-9_/+-]+$") | (F.col("in_path") == 1) | (F.col("coverage") > 0.9), 0))


def _best(scored: DataFrame, threshold: float) -> DataFrame:
    """The best place of each secret of a text, if it scores ``threshold`` or more."""
    return (scored.where(F.col("score") >= threshold).groupBy("row", "doc_id", "secret")
            .agg(F.max(F.struct("score", "before")).alias("best")).select("doc_id", "secret", "best.before", "best.score"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Secrets in the whole texts of ``docs`` (doc_id long, text string).

    ``labelled`` has reviewed findings: secret, before, after, label (1: a secret). Without
    it, findings whose form settles the case are the labelled ones. Returns a row for each
    distinct secret of a text, at the place where it scores best: doc_id, secret, before, score.

    Values that are assigned to a secret's name count from 8 characters on, other runs of
    key-like characters from 16.

    Null, empty and short texts have none. Rows without a doc_id are scanned too, and
    repeated rows give repeated findings. With labels of one kind only, that label decides.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = work_dir(docs.sparkSession, "secrets")
    triples = staged(dictionary(docs), folder, "dictionary")
    found = staged(describe(staged(candidates(docs), folder, "places"), triples).withColumn("label", settled()), folder, "candidates")
    learned = found if labelled is None else describe(labelled.select("secret", "before", "after", "label"), triples)
    # A secret counts once for each kind of place, so that one that stands everywhere does not outweigh the others.
    learned = (learned.where("label is not null").select(*FEATURES, F.col("label").cast("double").alias("label"), "secret")
               .distinct().orderBy(F.xxhash64("secret", *FEATURES), "secret", *FEATURES).limit(MOST_FINDINGS))
    learned = staged(learned, folder, "labelled")
    kinds = [r.label for r in learned.select("label").distinct().collect()]
    if len(kinds) < 2:
        return _best(found.withColumn("score", F.lit(kinds[0] if kinds else 0.0)), threshold)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featureSubsetStrategy="onethird")
    model = forest.fit(assemble.transform(learned))
    scored = model.transform(assemble.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return _best(scored, threshold)


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "<secret>", key: str = "doc_id") -> DataFrame:
    """``docs`` with every occurrence of the found secrets in ``text`` replaced; all rows and columns stay."""
    own = (secrets.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.array_sort(F.collect_set("secret"), lambda a, b: F.length(b) - F.length(a)).alias("_secrets")))
    text = F.aggregate("_secrets", F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(mark)))
    joined = docs.join(own, key, "left").withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(text))
    return joined.select(*docs.columns)
