"""Credentials in texts, told from copied examples by who holds them.

A credential that many owners' repositories hold is an example that was copied from
a manual; one that belongs to a single owner may still open a door. All candidates of
the corpus are therefore hashed and counted by distinct owners and repositories, and
every finding learns whether its value is widely copied. Findings are expressed in
DataFrame functions alone. Only documents with a finding, a small part of all, are
joined with the counts; the others pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.llm.common import bind, read_table, settled

#: Kinds of findings in the order in which findings at one place are listed, with
#: their pattern, the group that holds the value, and the value's least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}", 0, 20),
}
#: Kinds that are reported whoever holds them; the others only where they look live.
ALWAYS = ("assign", "access", "hex")
#: A value held by so many owners and repositories is a copied example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
REDACTED = "[SECRET]"

FINDING = "struct<start:int,rank:int,end:int,kind:string,value:string>"
#: Findings that are listed together. A list grows by copying it, so long ones are lists of lists.
LISTED = 256


def _in_order(size: Column, zero: Column, step, empty: Column) -> Column:
    """All that ``step(state, i)`` finds for i from 0 to ``size`` - 1, in order.

    The state has ``at`` and the list ``found``, to which steps add; it begins with ``zero`` and ``empty``.
    """
    def block(state: Column, first: Column) -> Column:
        last = F.least(first + LISTED, size) - 1
        inner = F.aggregate(F.sequence(first, last), F.struct(state["at"].alias("at"), empty.alias("found")), step)
        return bind(inner, lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")))
    begin = F.struct(zero.alias("at"), F.filter(F.array(empty), lambda _: F.lit(False)).alias("found"))
    return F.when(size > 0, F.aggregate(F.sequence(F.lit(0), size - 1, F.lit(LISTED)), begin, block,
                                        lambda state: F.flatten(state["found"])))


def findings_of(text: Column, kind: str) -> Column:
    """All findings of one kind, leftmost first and without overlap; places in code points.

    The text between the matches gives the places, since ``split`` and
    ``regexp_extract_all`` walk through the same matches.
    """
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)

    def place(matches: Column, between: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            match = F.get(matches, i)
            start = acc["at"] + F.length(F.get(between, i))
            end = start + F.length(match)
            value = F.regexp_extract(match, pattern, group)
            return F.struct(end.alias("at"), F.concat(acc["found"], F.array(F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                F.lit(kind).alias("kind"), value.alias("value")))).alias("found"))
        return _in_order(F.size(matches), F.lit(0), step, F.array().cast(f"array<{FINDING}>"))

    found = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, bind(F.split(text, pattern, -1), lambda between: place(matches, between))))
    return F.filter(F.coalesce(found, F.array().cast(f"array<{FINDING}>")), lambda f: F.length(f["value"]) >= least)


def candidates(text: Column) -> Column:
    """The findings of every kind in a text (null: none), by place and kind.

    An opaque string counts where it mixes capitals, small letters and digits and
    lies in no other finding.
    """
    text = F.coalesce(text, F.lit(""))
    named = F.concat(*(findings_of(text, kind) for kind in ALWAYS))
    mixed = F.filter(findings_of(text, "opaque"), lambda f: f["value"].rlike("[A-Z]")
                     & f["value"].rlike("[a-z]") & f["value"].rlike("[0-9]"))
    return bind(named, lambda base: F.sort_array(F.concat(base, F.filter(mixed, lambda o: ~F.exists(
        base, lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))))))


def copied_values(found: DataFrame) -> DataFrame:
    """The hashes of values that many distinct owners and repositories hold.

    ``found`` has ``owner``, ``repository`` and ``found``. Counting is aggregated before
    it is shuffled, so a value that a third of all rows hold is no burden.
    """
    values = found.select("owner", "repository", F.explode("found.value").alias("value"))
    return (values.groupBy(F.sha2("value", 256).alias("hash"))
            .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
            .where((F.col("owners") >= EXAMPLE_OWNERS) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)))


def scan_secrets(docs: DataFrame, owner: str, repository: str, text: str = "text",
                 into: str = "secrets") -> DataFrame:
    """Add ``into`` to every row: its findings, each with whether its value is ``copied``.

    Findings are structs of ``start``, ``end`` (code points, end exclusive), ``kind``,
    ``value`` and ``copied``, in the order of the text. Other columns pass; an existing
    column ``into`` is replaced. Null texts have no findings; null owners and
    repositories count for none; repeated rows count once and are all reported.
    """
    rows = docs.drop(into).select(F.struct("*").alias("doc"))
    found = rows.withColumn("found", candidates(F.col("doc")[text]))
    # The few documents with findings are stored, so that texts are searched twice at most.
    hit = settled(found.where(F.size("found") > 0).withColumn("key", F.sha2(F.col("doc")[text], 256)))
    copied = copied_values(hit.select(F.col("doc")[owner].alias("owner"), F.col("doc")[repository].alias("repository"), "found"))
    # Equal texts have equal findings, so each distinct text is looked up once.
    held = (hit.select("key", F.explode("found.value").alias("value")).select("key", F.sha2("value", 256).alias("hash"))
            .distinct().join(copied, "hash").groupBy("key").agg(F.collect_set("hash").alias("examples")))

    def finding(f: Column, is_copied: Column) -> Column:
        return F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind"),
                        f["value"].alias("value"), is_copied.alias("copied"))

    told = hit.join(held, "key", "left").select("doc", F.transform("found", lambda f: finding(
        f, F.coalesce(F.array_contains("examples", F.sha2(f["value"], 256)), F.lit(False)))).alias("secrets"))
    none = found.where(F.size("found") == 0).select("doc", F.transform(
        "found", lambda f: finding(f, F.lit(False))).alias("secrets"))
    return told.unionByName(none).select("doc.*", F.filter(
        "secrets", lambda s: s["kind"].isin(*ALWAYS) | ~s["copied"]).alias(into))


def redact(text: Column, secrets: Column) -> Column:
    """``text`` with the value of every finding that is no copied example replaced.

    Values that overlap are replaced as one, so that no part of any is left.
    """
    live = F.filter(secrets, lambda s: ~s["copied"])
    spans = F.sort_array(F.transform(live, lambda s: F.struct(
        (s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end"))))

    def replaced(spans: Column) -> Column:
        gap = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))

        def step(acc: Column, i: Column) -> Column:
            span = F.get(spans, i)
            kept = F.when(span["start"] >= acc["at"], F.concat(acc["found"], gap(acc["at"], span["start"])))
            return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.coalesce(kept, acc["found"]).alias("found"))

        def write(some: Column) -> Column:
            # Places are found by counting characters, so neighbouring gaps are cut from a part of the text.
            start = some[0]["start"]
            return bind(F.substring(text, start + 1, F.element_at(some, -1)["end"] - start), lambda part: F.array_join(
                F.transform(some, lambda g: F.substring(part, g["start"] - start + 1, g["end"] - g["start"])), REDACTED))

        gaps = F.concat(_in_order(F.size(spans), F.lit(0), step, F.array().cast("array<struct<start:int,end:int>>")),
                        gap(F.array_max(spans["end"]), F.length(text)))
        return bind(gaps, lambda all_gaps: F.array_join(F.transform(
            F.sequence(F.lit(1), F.size(all_gaps), F.lit(LISTED)),
            lambda first: bind(F.slice(all_gaps, first, LISTED), write)), REDACTED))

    return F.when(F.size(live) == 0, text).otherwise(bind(spans, replaced))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The findings of every document. A source owns its documents, which stand for repositories."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    scanned = scan_secrets(docs.withColumn("repository", F.col("doc_id")), "source", "repository")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    return scanned.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in ALWAYS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*ALWAYS))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count(lambda s: s["copied"]).alias("n_copied"))
