"""Find secrets in texts, and weak ones only where the parts of a credential stand together.

Everything is built-in column functions. Positions are character offsets, end exclusive.

Strong findings stand by themselves: assigned secrets, access key ids and long hexadecimal
strings. Weak parts are common in harmless text: an account name, a short password, the address
of a service. A credential takes several of them, so a login or an endpoint is reported only near
a secret, and a weak secret only near a login or an endpoint, within one scope. Scopes are
paragraphs: a blank line ends what belongs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAME = r"[\"']?\x20*[:=]\x20*[\"']?"
_VALUE = "[A-Za-z0-9+/_.=-]"

#: Findings that need no company, in the order in which those at one place are listed. The least
#: lengths of access and hex are part of the pattern; that of an assigned value is checked later,
#: as a match with a short value uses up its text. Patterns with many names first look at the next
#: letter, here and below: most places in a text are passed over without trying every name.
STRONG = {
    "assign": rf"(?i:(?=[psta])(password|passwd|secret|token|api_?key)){_NAME}({_VALUE}+)",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
LEAST_ASSIGNED = 8

#: Where a name may begin: also behind a prefix, as in DB_USER.
_START = "(?<![A-Za-z0-9])"
#: A secret key without a name: 40 characters, upper and lower case among them.
_BARE = (r"(?<![A-Za-z0-9+/_.-])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])"
         "[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")

#: Parts that say little alone. The short secrets are those that are no strong finding. An access
#: key id is no secret, also where it is called an access key.
WEAK = {
    "login": rf"(?i:(?=[ulac]){_START}(?:user(?:name)?|login|account|client_?id|access_?id){_NAME}[A-Za-z0-9_.@+-]{{3,}})",
    "key": rf"(?:(?i:(?=[pacst]){_START}(?:(?:pass|pwd|passphrase|auth|credentials?){_NAME}{_VALUE}{{4,}}"
           rf"|(?:password|passwd|secret|token|api_?key){_NAME}{_VALUE}{{4,7}}(?!{_VALUE})"
           rf"|(?:secret[_\x20-]?(?:access[_\x20-]?)?|access[_\x20-]?)key{_NAME}(?!AKIA){_VALUE}{{4,}}))|{_BARE})",
    "endpoint": r"(?i:(?=[hfsjpmrae])(?:\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}"
                rf"|{_START}(?:host|endpoint|server){_NAME}[A-Za-z0-9.-]{{4,}}))",
}
KINDS = [*STRONG, *WEAK]
SECRETS = ["assign", "hex", "key"]
_BREAK = r"\n[ \t\r]*(?=\n)"

#: How many characters may lie between two parts of one credential.
REACH = 200


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """What makes up the text up to each match: (kind, number, characters before it, match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")),
                       lambda part, number: F.struct(
                           F.lit(kind).alias("kind"), number.alias("number"), F.length(part["gap"]).alias("gap"),
                           part["match"].alias("match")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda row: row["match"].isNotNull()))


def find_spans(texts: DataFrame, keys: list[str], reach: int = REACH) -> DataFrame:
    """Rows (keys, ``kind``, ``start``, ``end``) for the column ``text`` of rows with distinct keys."""
    text = F.col("text")
    found = texts.select(*keys, "text", *[_pieces(text, kind, pattern).alias(f"_{kind}")
                                          for kind, pattern in (STRONG | WEAK).items()])
    # Breaks matter only to weak parts. Whether there are any is known by now, without another search.
    weak = F.coalesce(*[f"_{kind}" for kind in WEAK])
    parts = [*[f"_{kind}" for kind in KINDS], F.when(weak.isNotNull(), _pieces(text, "break", _BREAK))]
    empty = F.array().cast("array<struct<kind:string,number:int,gap:int,match:string>>")
    rows = (found.select(*keys, F.explode(F.concat(*[F.coalesce(part, empty) for part in parts])).alias("part"))
            .select(*keys, "part.*").distinct().repartition(*keys))
    along = Window.partitionBy(*keys, "kind").orderBy("number")
    value = F.regexp_extract("match", STRONG["assign"], 2)
    spans = (rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(along))
             .withColumn("start", F.col("end") - F.length("match"))
             .where((F.col("kind") != "assign") | (F.length(value) >= LEAST_ASSIGNED))
             .select(*keys, "kind", "start", "end"))
    order = Window.partitionBy(*keys).orderBy("start", "end", "kind")
    scoped = (spans.withColumn("scope", F.count(F.when(F.col("kind") == "break", 1)).over(order))
              .where("kind != 'break'").withColumn("secret", F.col("kind").isin(SECRETS)))
    order = Window.partitionBy(*keys, "scope").orderBy("start", "end", "kind")
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1),
                     order.rowsBetween(1, Window.unboundedFollowing))

    def near(wanted: Column) -> Column:
        """Whether such a part ends or begins within reach; the nearest on either side tells."""
        return (F.coalesce(F.col("start") - F.max(F.when(wanted, F.col("end"))).over(before) <= reach, F.lit(False))
                | F.coalesce(F.min(F.when(wanted, F.col("start"))).over(after) - F.col("end") <= reach, F.lit(False)))

    linked = F.when(F.col("secret"), near(~F.col("secret"))).otherwise(near(F.col("secret")))
    return (scoped.withColumn("linked", linked).where(F.col("linked") | F.col("kind").isin(list(STRONG)))
            .select(*keys, "kind", "start", "end"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 reach: int = REACH) -> DataFrame:
    """One row per document: ``doc`` and ``spans``, its findings (start, kind, end) in order.

    A null text counts as empty and has no findings. Repeated rows each get theirs, and so do
    different texts under one id.
    """
    texts = docs.select(F.col(id_column).alias("doc"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    found = (find_spans(texts, ["doc", "hash"], reach).groupBy("doc", "hash")
             .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")))
    here, there = texts.select("doc", "hash").alias("here"), found.alias("there")
    same = F.col("here.doc").eqNullSafe(F.col("there.doc")) & (F.col("here.hash") == F.col("there.hash"))
    return here.join(there, same, "left").select("here.doc", F.coalesce(
        "spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
