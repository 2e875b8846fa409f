"""Find leaked secrets in texts, and tell them from strings that only look like ones.

Every long mixed string of a text is a candidate. A random forest trained on
labelled findings judges each by its length and character transitions, how much
of it common words cover, the path it stands in and the words around it.
Extraction, features, training and judgement all run as Spark expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run that can hold a key: at least twelve characters of the alphabets that keys are written in.
RUN = r"[A-Za-z0-9+/_\-]{12,}"
LEAST_LENGTH = 12
#: What makes a run a candidate by itself: a digit, changes of case inside, or the shape of a widely used kind of key.
TELLING = r"[0-9]|(?:[a-z][A-Z].*){3}|^A[KS]IA[A-Z]{16}$|^gh[a-z]_[A-Za-z]{36}|^[prs]k[_-](live|test|proj)[_-]|^xox[a-z]-|^AIza[A-Za-z_-]{35}"
#: A value given to a name like password, token or key, or the password of a login in a URL or after an
#: option such as -u: first what stands before the value, then the value, of any length.
ASSIGNED = (
    r"""(?i)((?:secret|token|passw|pwd|key|credential|auth|bearer)[\w.\-]{0,40}[\\"'\]]{0,3}\s?[=:]{1,2}>?\s?(?:\\?["'])?"""
    r"""|://[^\s/:@]{0,80}:|^(?:-u|--user|--proxy-user)\s[^\s:]{0,80}:)"""
    r"""((?<=://[^\s/:@]{0,80}:)[^\s/@]+(?=@)|(?<=")[^"]+|(?<=')[^']+|[^\s"'&,;=:/{\[][^\s"'&,;]*)"""
)
LOGIN_OPTION = "^(-u|--user|--proxy-user)$"
#: Words between the name and the value of a login header.
SCHEME = "(?i)^(basic|bearer|digest|token|apikey)$"
#: Characters of an earlier word in which the name of a value is looked for.
NAME_REACH = 60
SIGN_LAST = "[=:]>?$"
NEIGHBOURS = 3
#: Words that people write into placeholders, samples and identifiers.
COMMON_WORDS = (
    "example", "sample", "test", "dummy", "fake", "placeholder", "changeme", "your", "insert",
    "secret", "password", "passwd", "token", "key", "value", "user", "admin", "default", "none",
    "null", "true", "false", "version", "release", "config", "service", "client", "server",
    "http", "https", "www", "com", "org", "net", "mail", "file", "image", "data", "page", "index",
)
NAMES_A_SECRET = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|private|credential|auth|bearer)"
NAMES_A_DIGEST = r"(?i)(commit|sha\d*|md5|hash|digest|checksum|etag|revision|uuid|guid|version|build)"
SAMPLE_PATH = r"(?i)(test|example|sample|doc|fixture|mock|demo|vendor)"
FEATURES = [
    "length", "digit_share", "upper_share", "transitions", "distinct_share", "hex_only",
    "digits_only", "longest_letters", "covered", "sample_path", "path_depth", "secret_near",
    "digest_near", "assigned",
]


def find_candidates(docs: DataFrame, id_column: str, text_column: str, path_column: str) -> DataFrame:
    """One row per candidate: the id, position (of its word in the text), run (its place in the word), candidate, before, after, path.

    Candidates are the runs of key characters that have a digit or a known key's shape, and
    all values given to a name like password, token or key. before and after are up to
    three words or runs on each side, before with what directly precedes the run in its own
    word. Null and empty texts have no candidates; a null path is empty.
    """
    words = F.split(F.col(text_column), r"[\x20\x09-\x0D]+")
    marked = F.transform(
        "words",
        lambda word, i: F.when(
            (F.length(word) >= LEAST_LENGTH)
            | word.rlike("[=:]")
            | F.get("words", i - 1).rlike(f"{SIGN_LAST}|{SCHEME}"),
            F.struct(word.alias("word"), i.alias("i"), _name_ahead(word, i).alias("name")),
        ),
    )
    telling_words = F.filter(
        marked,
        lambda x: x.isNotNull() & (x["word"].rlike(RUN) | F.concat(x["name"], x["word"]).rlike(ASSIGNED)),
    )
    split = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"),
        words.alias("words"),
    )
    found = split.select(
        "id",
        "path",
        F.explode(
            F.transform(
                telling_words,
                lambda x: F.struct(
                    x["i"].alias("position"),
                    x["word"].alias("word"),
                    F.concat(x["name"], x["word"]).alias("named"),
                    _up_to("words", x["i"], " ").alias("ahead"),
                    F.array_join(F.slice("words", x["i"] + 2, NEIGHBOURS), " ").alias("after"),
                ),
            )
        ).alias("at"),
    )
    # Each piece of a word ends with a run and starts where the last one ended.
    pieces = F.regexp_extract_all("at.word", F.lit(f"(?s).*?({RUN})"), F.lit(0))
    runs = F.transform("pieces", lambda piece, k: _run_in_word(piece, k))
    names, values = (F.regexp_extract_all("at.named", F.lit(ASSIGNED), F.lit(group)) for group in (1, 2))
    assigned = F.transform("values", lambda value, k: _assigned_value(value, k))
    told = F.filter(runs, lambda x: x["candidate"].rlike(TELLING))
    # A value that is a telling run as a whole is among the runs already.
    others = F.filter(
        assigned,
        lambda x: ~(x["candidate"].rlike(f"^{RUN}$") & x["candidate"].rlike(TELLING))
        & ~x["candidate"].rlike(SCHEME),
    )
    return (
        found.select("id", "path", "at", pieces.alias("pieces"), names.alias("names"), values.alias("values"))
        .select("id", "path", F.col("at.position").alias("position"), F.explode(F.concat(told, others)).alias("found"))
        .select(F.col("id").alias(id_column), "position", "found.*", "path")
    )


def _name_ahead(word: Column, i: Column) -> Column:
    """The end of the words before word i that may name it as a value; empty if no sign stands between."""
    last, earlier = F.get("words", i - 1), F.get("words", i - 2)
    ahead = (
        F.when(last.rlike("^[=:]{1,2}>?$"), F.concat(F.right(earlier, F.lit(NAME_REACH)), last))
        .when(last.rlike(LOGIN_OPTION), F.concat(last, F.lit(" ")))
        .when(last.rlike(SCHEME) & earlier.rlike(SIGN_LAST), F.right(earlier, F.lit(NAME_REACH)))
        .when(word.rlike("^[=:]") | last.rlike(SIGN_LAST), F.right(last, F.lit(NAME_REACH)))
    )
    return F.coalesce(F.regexp_extract(ahead, r"""[^=:,;&]*[=:]{0,2}>?$""", 0), F.lit(""))


def _assigned_value(value: Column, k: Column) -> Column:
    """Value k of a word, numbered after the word's runs, with its name before it."""
    return F.struct(
        (F.size("pieces") + k).alias("run"),
        value.alias("candidate"),
        F.concat_ws(" ", F.when(k < NEIGHBOURS, F.col("at.ahead")), F.get("names", k)).alias("before"),
        F.concat_ws(" ", F.when(k + NEIGHBOURS >= F.size("values"), F.col("at.after"))).alias("after"),
    )


def _up_to(items: str, i: Column, between: str) -> Column:
    """The neighbours before item i, joined."""
    return F.array_join(F.slice(items, F.greatest(i - NEIGHBOURS, F.lit(0)) + 1, F.least(i, F.lit(NEIGHBOURS))), between)


def _run_in_word(piece: Column, k: Column) -> Column:
    """The run that ends piece k of a word; words around it count only near the word's ends."""
    candidate = F.regexp_extract(piece, f"({RUN})$", 1)
    start = F.concat(_up_to("pieces", k, ""), F.substring(piece, F.lit(1), F.length(piece) - F.length(candidate)))
    rest = F.array_join(F.slice("pieces", k + 2, NEIGHBOURS), "")
    return F.struct(
        k.alias("run"),
        candidate.alias("candidate"),
        F.concat_ws(" ", F.when(k < NEIGHBOURS, F.col("at.ahead")), start).alias("before"),
        F.concat_ws(
            " ", F.when(rest != "", rest), F.when(k + NEIGHBOURS >= F.size("pieces"), F.col("at.after"))
        ).alias("after"),
    )


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features; findings need candidate, before, after and path, nulls counting as empty."""
    filled = findings.fillna("", ["candidate", "before", "after", "path"])
    candidate, near = F.col("candidate"), F.concat_ws(" ", "before", "after")
    change = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    bare = F.regexp_replace(F.lower(candidate), "|".join(sorted(COMMON_WORDS, key=len, reverse=True)), "")
    values = {
        "length": F.length(candidate),
        "digit_share": _share("[0-9]"),
        "upper_share": _share("[A-Z]"),
        "transitions": _share(change),
        "distinct_share": F.size(F.array_distinct(F.split(candidate, ""))) / F.length(candidate),
        "hex_only": candidate.rlike("^[0-9a-fA-F-]+$"),
        "digits_only": candidate.rlike("^[0-9-]+$"),
        "longest_letters": F.array_max(F.transform(F.split(candidate, "[^A-Za-z]+"), F.length)),
        "covered": 1 - F.length(bare) / F.length(candidate),
        "sample_path": F.col("path").rlike(SAMPLE_PATH),
        "path_depth": F.size(F.split("path", "/")),
        "secret_near": near.rlike(NAMES_A_SECRET),
        "digest_near": near.rlike(NAMES_A_DIGEST),
        "assigned": F.col("before").rlike("[=:][\"' ]*$"),
    }
    return filled.select(
        "*", *[F.coalesce(value.cast("double"), F.lit(0.0)).alias(f"f_{name}") for name, value in values.items()]
    )


def train(labelled: DataFrame, most_findings: int = 20_000, seed: int = 7) -> PipelineModel | None:
    """A forest from labelled findings: candidate, before, after, path and is_secret.

    At most most_findings are used, in the order of their hash; rows without a
    label are left out. There is no forest unless both labels occur.
    """
    some = (
        labelled.where("is_secret is not null")
        .orderBy(F.xxhash64("candidate", "before", "after", "path"), "candidate")
        .limit(most_findings)
    )
    if some.select("is_secret").distinct().count() < 2:
        return None
    rows = with_features(some).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=seed
    )
    gather = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    return Pipeline(stages=[gather, forest]).fit(rows)


def judge(findings: DataFrame, model: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """Add secret_probability and is_secret to findings; false positives stay, marked false.

    Without a model every finding counts as a secret, with an unknown probability.
    """
    kept = [name for name in findings.columns if name not in ("secret_probability", "is_secret")]
    if model is None:
        unknown = F.lit(None).cast("double").alias("secret_probability")
        return findings.select(*kept, unknown, F.lit(True).alias("is_secret"))
    chance = vector_to_array("probability")[1].alias("secret_probability")
    return model.transform(with_features(findings)).select(*kept, chance).withColumn(
        "is_secret", F.col("secret_probability") >= least
    )
