"""Find secrets in documents, and weak candidates whose complementary parts stand nearby.

Assignments to password-like names, access key ids and long hexadecimal runs count by
themselves. Three weaker kinds (login names, opaque mixed strings and service addresses) occur
in harmless text too, so they are reported only where credentials come together: an opaque
string near an identifier, a login near a secret, an address near both.

Matches are found in each text's own row; only they are shuffled. Positions count code points
from 0, ends are exclusive. NULL and empty texts have no spans; repeated documents get equal
results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsync.llm.text import document_key, whole

VALUE = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Part:
    """A kind of span: its pattern, its role in a credential, and a pattern its matches must pass."""

    kind: str
    role: str
    pattern: str
    passes: str | None = None
    weak: bool = False


ASSIGN = rf"""(?i)(password|passwd|secret|token|api_?key){VALUE}([A-Z0-9+/_.=-]+)"""
PARTS = (
    Part("assign", "secret", ASSIGN, rf"""(?i)^(password|passwd|secret|token|api_?key){VALUE}[A-Z0-9+/_.=-]{{6,}}"""),
    Part("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    Part("hex", "secret", r"[0-9a-f]{24,}"),
    Part("login", "identifier", rf"""(?i)\b(user|user_?name|login|client_?id){VALUE}[A-Z0-9._@-]{{3,}}""", weak=True),
    Part("opaque", "secret", r"[A-Za-z0-9+/]{32,}", r"(?s)^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", weak=True),
    Part("endpoint", "endpoint", r"""\b(https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\x00-\x20"'<>]+""",
         weak=True),
)


def spans(documents: DataFrame, parts: tuple[Part, ...] = PARTS) -> DataFrame:
    """document (key), kind, rank (of the kind), role, weak, start, end of every passing match.

    The text between matches and the matches themselves alternate, so a running sum of their
    lengths gives each match its place.
    """
    texts = documents.select(document_key().alias("document"), whole("text").alias("text"))
    matches = texts.select("document", "text", *(
        F.regexp_extract_all("text", F.lit(p.pattern), F.lit(0)).alias(f"m{i}") for i, p in enumerate(parts)))

    def measured(i: int, part: Part):
        ok = (lambda m: m.rlike(part.passes)) if part.passes else (lambda m: F.lit(True))
        gaps = F.slice(F.split("text", part.pattern), F.lit(1), F.size(f"m{i}"))
        pieces = F.zip_with(gaps, f"m{i}", lambda gap, m: F.struct(
            F.length(gap).alias("gap"), F.length(m).alias("length"), ok(m).alias("ok")))
        return F.struct(F.lit(i).alias("rank"), F.when(F.size(f"m{i}") > 0, pieces).alias("pieces"))

    kinds = matches.select("document", F.explode_outer(F.array(*(
        measured(i, p) for i, p in enumerate(parts)))).alias("k"))
    pieces = (kinds.select("document", "k.rank", F.posexplode("k.pieces").alias("nth", "piece"))
              .select("document", "rank", "nth", "piece.*").distinct())
    so_far = Window.partitionBy("document", "rank").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)

    def of(field: str):
        return F.array(*(F.lit(getattr(p, field)) for p in parts))[F.col("rank")].alias(field)

    return (pieces.select("document", "rank", "length", "ok", end.alias("end")).filter("ok")
            .select("document", "rank", of("kind"), of("role"), of("weak"),
                    (F.col("end") - F.col("length")).alias("start"), "end"))


def linked(found: DataFrame, reach: int = 200) -> DataFrame:
    """The strong spans, and the weak ones with their complementary parts in the same scope.

    The scope of a span goes from ``reach`` characters before its start to as many after its end,
    and holds every span that overlaps it, however long.
    """
    before = Window.partitionBy("document").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("document").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def of_role(role: str, field: str):
        return F.when(F.col("role") == role, F.col(field))

    roles = ("secret", "identifier")
    marked = found.withColumns({f"end_{r}": F.max(of_role(r, "end")).over(before) for r in roles}).withColumns(
        {f"start_{r}": F.min(of_role(r, "start")).over(after) for r in roles})

    def near(role: str):
        return F.coalesce(F.col(f"end_{role}") >= F.col("start") - reach, F.lit(False)) | F.coalesce(
            F.col(f"start_{role}") <= F.col("end") + reach, F.lit(False))

    complete = ((F.col("role") == "identifier") | near("identifier")) & ((F.col("role") == "secret") | near("secret"))
    return marked.filter(~F.col("weak") | complete).select(*found.columns)


def scan_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, rank, kind, end, weak) in order."""
    found = linked(spans(documents), reach).groupBy("document").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "weak"))).alias("spans"))
    return documents.select("doc_id", document_key().alias("document")).join(found, "document", "left").drop("document")


def as_text(found) -> F.Column:
    """Spans as kind:start:end, comma-joined; NULL as the empty text."""
    return F.coalesce(F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","),
                      F.lit(""))
