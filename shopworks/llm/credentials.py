"""Credentials left in texts: pattern candidates, judged by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import stored

#: Long runs of characters that keys and tokens are made of.
RUN = r"(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/.-]{16,}={0,2}"

#: The place after a name such as db_password and its sign.
NAMED = r"""(?<=(?i:passw|passphrase|pass|pwd|secret|token|credential|api.?key|access.?key)[\w-]{0,30}["']?\]?\s{0,4}[:=]{1,2}>?\s{0,4}%s)"""

#: Values of any length after such a name: in quotes, or up to white space, the next setting or closing marks.
VALUE = "|".join((
    NAMED % '"' + r'[^"\r\n]++(?=")', NAMED % "'" + r"[^'\r\n]++(?=')",
    NAMED % "" + r"""(?:(?![&;,][\w ]{1,30}=|[.,;:)\]}]+(?:\s|\z))[^\s"'])++""",
))

#: The password in an address such as user:password@host.
LOGIN = r"""(?<=[\w.%+-]:)[^\s/"'<>]{1,200}(?=@[\w(\[])"""

#: The first parts are quick tests that most places fail.
CANDIDATE = rf"""(?:(?<=[:=>\s"'])(?<=[:=>][\s"']{{0,5}})(?:{LOGIN}|{VALUE})|{RUN})"""

#: Characters of the text before and after a candidate that its neighbouring words are taken from.
CONTEXT = 40
AROUND = rf"(?={CANDIDATE})(?<=(\A[\s\S]{{0,{CONTEXT - 1}}}|[\s\S]{{{CONTEXT}}})){CANDIDATE}(?=([\s\S]{{0,{CONTEXT}}}))"

#: Characters that Java counts as two when it looks back.
WIDE = r"[\x{10000}-\x{10FFFF}]"

#: Common parts of words, which random strings seldom hold.
DICTIONARY = (
    "able|ance|base|class|com|config|content|data|default|demo|ent|error|example|file|false|get|here|html|http|image|index|ing|ion|"
    "item|key|list|main|mail|ment|name|null|page|pass|placeholder|sample|secret|server|set|size|sub|test|text|the|time|token|true|"
    "type|user|value|version|with|word|www|your"
)

FEATURES: dict[str, str] = {
    "length": "least(length(value), 200)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "capitals": "regexp_count(value, '[A-Z]') / length(value)",
    "marks": "regexp_count(value, '[_+/=.-]') / length(value)",
    "letter_to_digit": "regexp_count(value, '[A-Za-z](?=[0-9])') / length(value)",
    "digit_to_letter": "regexp_count(value, '[0-9](?=[A-Za-z])') / length(value)",
    "case_changes": "regexp_count(value, '[a-z](?=[A-Z])|[A-Z](?=[a-z])') / length(value)",
    "repeats": r"regexp_count(value, '(.)(?=\\1)') / length(value)",
    "dictionary": f"length(regexp_replace(lower(value), '{DICTIONARY}', '')) / length(value)",
    "path": r"cast(value rlike '/.*/|^[.]|[.][a-z]{2,5}$' or before rlike '(://|/|@)\\S*$' as int)",
    "assigned": r"""cast(before rlike '[:=]\\s*["\']?$' as int)""",
    "named": r"""cast(lower(before) rlike '(token|secret|passw|pwd|credential|auth|bearer|api|key)\\w*["\']?\\s*[:=]?\\s*["\']?$' as int)""",
    "other_name": r"""cast(lower(before) rlike '(sha\\d*|md5|commit|digest|checksum|integrity|hash|uuid|guid|id|version|rev|order|card|phone)\\w*["\']?\\s*[:=]?\\s*["\']?$' as int)""",
    "symbols": "regexp_count(value, '[^A-Za-z0-9_+/=. -]')",
    "code": r"""cast(value rlike '[(\\[{<$%]|[*]{3}|^(?i:none|null|nil|true|false|undefined|string|str|required|optional|changeme|x+)$' as int)""",
    "login": r"""cast(after like '@%' and before rlike '[\\w.%+-]:$' and not lower(before) rlike '(mail|mailto|contact|from|to|cc):$' as int)""",
}


def candidates(text: Column) -> Column:
    """All runs that match ``CANDIDATE``, in order: ``value``, ``before`` and ``after``, as an array of structs.

    Emoji and other wide characters are read as U+FFFD, one for each, so that all places stay as they are.
    """
    text = F.regexp_replace(text, WIDE, "\ufffd")
    between = F.split(text, CANDIDATE, -1)
    found, before, after = (F.regexp_extract_all(text, F.lit(AROUND), F.lit(i)) for i in range(3))
    # Zipped first, since a function's body would search the text again for each element.
    parts = F.arrays_zip(found.alias("value"), before.alias("before"), after.alias("after"), between.alias("gap"))
    placed = F.transform(parts, lambda p, i: F.struct(i.alias("n"), p["value"].alias("value"), p["before"].alias("before"), p["after"].alias("after"), F.length(p["gap"]).alias("gap")))
    return F.filter(placed, lambda p: p["value"].isNotNull())  # the last gap has no candidate after it


def example_findings(spark: SparkSession, rows: int = 10_000) -> DataFrame:
    """Labelled findings made up for training: ``value``, ``before``, ``after`` and ``is_secret``.

    Random strings in the forms of common credentials, given to names such as ``token`` or ``api_key``, are
    secrets, and so are keys without a name, short passwords after such names and those in addresses. Checksums,
    identifiers, card-like numbers, paths, mail addresses, placeholders, code and plain words aren't, whatever
    their names.
    """
    pick = lambda salt, *values: F.element_at(F.array(*[F.lit(v) if isinstance(v, str) else v for v in values]), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    hexed = F.sha2(F.concat(F.lit("made up "), F.col("id")), 256)
    coded = F.translate(F.base64(F.unhex(hexed)), "=", "")
    digits = F.translate(hexed, "abcdef", "123456")
    part = lambda salt: pick(salt, "example", "content", "user", "default", "image", "page", "your", "server", "value", "order", "index", "main")
    words = lambda mark: F.concat_ws(mark, part("a"), part("b"), part("c"), part("d"))
    key = pick("k", "token", "api_key", "secret", "password", "auth_token", "client_secret", "TOKEN", "access_key",
               "AWS_SECRET_ACCESS_KEY", "PRODUCTION_DATABASE_PASSWORD", "github_personal_access_token")
    other = pick("o", "commit", "sha256", "md5", "checksum", "id", "uuid", "version", "digest")
    sign = pick("s", ' = "', "=", ": ", '": "', " = '", ":")
    prose = pick("p", "see ", "the ", ". ", "and then ", "from ", ", ")
    secret = pick("v", F.left(hexed, F.lit(32)), F.left(hexed, F.lit(40)), F.upper(F.left(hexed, F.lit(40))), hexed, coded,
                  F.left(coded, F.lit(20)), F.left(coded, F.lit(32)), F.concat(F.lit("sk_live_"), F.left(coded, F.lit(24))),
                  F.concat(F.lit("AKIA"), F.upper(F.left(hexed, F.lit(16)))))
    uuid = F.regexp_replace(F.left(hexed, F.lit(32)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    plain = pick("w", words("-"), words("_"), words("."), words(""), F.concat(words("/"), F.lit(".html")), F.left(digits, F.lit(16)),
                 F.repeat(F.lit("x"), F.lit(24)), F.repeat(F.lit("-"), F.lit(30)), F.concat(F.lit("mail"), F.left(digits, F.lit(1)), F.lit(".example.com")))
    bare = pick("b", coded, F.left(coded, F.lit(32)), F.concat(F.lit("sk_live_"), F.left(coded, F.lit(24))),
                F.concat(F.lit("AKIA"), F.upper(F.left(hexed, F.lit(16)))))
    number = lambda n: F.left(digits, F.lit(n))
    word = pick("pw", "hunter", "dragon", "Sunny", "monkey", "Winter", "letme", "qwerty", "Tiger")
    password = pick("q", F.concat(word, number(1), F.lit("!")), F.concat(word, number(3)), F.concat(word, F.lit("#"), number(2)), F.left(coded, F.lit(8)),
                    F.left(coded, F.lit(12)), F.concat(F.left(coded, F.lit(5)), F.lit("$"), F.substring(coded, 9, 5)), F.concat(F.lit("p@"), word, number(2)))
    code = pick("c", "None", "null", "true", "string", "required", "the", "is", "a", "your", "get_password()", "os.environ[", "${PASSWORD}", "<password>",
                "********", "%s", "{token}", "xxxx", "changeme", "self.token", "user.password", "not", "this", "next", part("e"))
    login = F.concat(pick("l", "postgres://", "see https://", "mysql://", "amqp://", "login "), part("f"), F.lit(":"))
    named, other_named = F.concat(prose, key, sign), F.concat(prose, other, sign)
    contact = F.concat(prose, pick("m", "mailto:", "email:", "contact:"))
    kinds = [
        *[(secret, named, "", 1.0)] * 3, (bare, prose, " ", 1.0), (password, named, "", 1.0), (password, login, "@db.example.com", 1.0),
        (pick("h", uuid, F.left(hexed, F.lit(40)), hexed, number(16)), other_named, "", 0.0), (plain, named, "", 0.0), (plain, prose, " ", 0.0),
        (code, named, " ", 0.0), (F.concat(part("g"), F.lit("."), part("i")), contact, "@example.com", 0.0),
    ]
    made = F.array(*[F.struct(v.alias("value"), b.alias("before"), F.lit(a).alias("after"), F.lit(y).alias("is_secret")) for v, b, a, y in kinds])
    return spark.range(0, rows, 1, 8).select(F.get(made, F.pmod("id", F.lit(len(kinds))).cast("int")).alias("x")).select("x.*")


def _measured(findings: DataFrame) -> DataFrame:
    return findings.withColumns({f"f_{name}": F.expr(rule).cast("double") for name, rule in FEATURES.items()})


def train(findings: DataFrame, trees: int = 30, depth: int = 8, seed: int = 1) -> PipelineModel:
    """A forest fitted to labelled findings (``value``, ``before``, ``after``, ``is_secret`` 0.0 or 1.0)."""
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=[f"f_{x}" for x in FEATURES], outputCol="features"), forest]).fit(_measured(findings))


def find_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """The credentials in the texts: one row for each place where one stands.

    Returns ``key``, ``text_hash``, ``start`` (characters before it), ``length``, ``value`` and
    ``probability``, which is at least ``least``. Rows with equal key and text are reported once. Texts that
    are null, empty or without a candidate give no rows.
    """
    found = (
        docs.where(F.col(text).rlike(CANDIDATE))
        .select(F.col(key), F.xxhash64(text).alias("text_hash"), F.explode(candidates(F.col(text))).alias("c"))
        .select(key, "text_hash", "c.*").dropDuplicates([key, "text_hash", "n"])
    )
    before = Window.partitionBy(key, "text_hash").orderBy("n")
    placed = found.withColumn("length", F.length("value")).withColumn("start", F.sum(F.col("gap") + F.col("length")).over(before) - F.col("length"))
    judged = model.transform(_measured(placed)).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= least).select(key, "text_hash", "start", "length", "value", "probability")


def redact(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The rows of ``docs`` with every secret found in them replaced by ``mark``; all other text stays.

    Further places of a long secret are replaced too. A short one may be a common word, and goes only where it was found.
    """
    place = F.struct("start", "length", "value")
    per_text = secrets.groupBy(F.col(key).alias("in_key"), F.col("text_hash").alias("in_text")).agg(F.collect_set(place).alias("places"))
    per_text = stored(per_text, "secrets")
    # Texts without a candidate can't hold a secret, and needn't be shuffled to meet the findings.
    suspect = F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False))
    rows = docs.where(suspect).select(F.struct("*").alias("row"))
    old, places = F.col("row")[text], F.col("places")
    # From the last place to the first, so that the places before stay right.
    clean = F.aggregate(F.reverse(F.array_sort(places)), old, lambda t, p: F.overlay(t, F.lit(mark), (p["start"] + 1).cast("int"), p["length"]))
    # Longer values first, in case one is part of another.
    values = F.array_distinct(F.transform(F.filter(places, lambda p: p["length"] >= 16), lambda p: p["value"]))
    clean = F.aggregate(F.array_sort(values, lambda a, b: F.length(b) - F.length(a)), clean, lambda t, v: F.replace(t, v, F.lit(mark)))
    same = F.col("row")[key].eqNullSafe(F.col("in_key")) & (F.xxhash64(old) == F.col("in_text"))
    new = F.when(places.isNull(), old).otherwise(clean)
    redacted = rows.join(per_text, same, "left").select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
    return docs.where(~suspect).union(redacted)
