"""Detect leaked credentials by linking their parts: identifier, secret and endpoint.

A random-looking string or a user name is not a finding on its own, but the two together are. Regex
patterns extract candidate parts, and an interval join finds those close together within one scope.
Only positions are shuffled, never the secrets, and everything runs in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from conceptspace.llm.rows import ROW_KEY, join_list_findings, select_keyed_texts
from conceptspace.llm.spans import (
    bind_once,
    select_by_rule,
    find_matches,
    redact,
    prefix_sums,
)
from conceptspace.sources.scratch import materialize, short_lived_tables

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 300

# A scope ends at a blank line, a section heading such as [default], or a line of three dashes.
_SCOPE_DELIMITER_PATTERN = (
    r"\n[ \t\r]*+(?=\n|\[[\w .-]{1,80}\][ \t\r]*+\n|---[ \t\r]*+\n)"
)
_ASSIGNMENT_PATTERN = r"""["']? *+[:=] *+["']?"""


class CredentialRule(NamedTuple):
    """Detection rule for one kind of credential part.

    A match of ``pattern`` counts only if the ``check`` regex also matches within it. A ``weak``
    part is reported only when a complementary part is nearby.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    weak: bool = False


CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        check=rf"^\w++{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}+"),
    CredentialRule("hex", SECRET, r"[0-9a-f]{24,}+"),
    CredentialRule(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    CredentialRule(
        "service_token",
        SECRET,
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}+",
    ),
    CredentialRule(
        "web_token", SECRET, r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"
    ),
    CredentialRule("url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    CredentialRule(
        "opaque",
        SECRET,
        r"(?<![\w+/.~-])[\w+/~-]{24,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialRule(
        "passphrase",
        SECRET,
        rf"""(?<![A-Za-z])(?i:passphrase|pass|pwd|pin|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+""",
        weak=True,
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|uid|login|(?:client|app|account|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}+",
        weak=True,
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        r"(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}+://(?:[^\s/@]++@)?[\w.-]++(?::[0-9]++)?",
        weak=True,
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(?::[0-9]++)?",
        weak=True,
    ),
)


def _extract_credential_parts(
    documents: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return one row per candidate part, with the index of its scope in the document."""

    def assign_scopes(matches: Column) -> Column:
        delimiter_flags = transform(
            matches, lambda match: (match["rule"] == len(rules)).cast("int")
        )
        return zip_with(
            matches,
            prefix_sums(delimiter_flags),
            lambda match, scope: match.withField("scope", scope),
        )

    matches = find_matches(
        col("text"), [*(rule.pattern for rule in rules), _SCOPE_DELIMITER_PATTERN]
    )
    rule_index = col("rule")
    rule_columns = (
        get(lit([getattr(rule, name) for rule in rules]), rule_index).alias(name)
        for name in ("kind", "role", "weak")
    )
    return (
        select_keyed_texts(documents)
        .select(*ROW_KEY, inline(bind_once(sort_array(matches), assign_scopes)))
        .filter(
            select_by_rule(
                rule_index, [col("value").rlike(rule.check) for rule in rules]
            )
        )
        .select(
            struct(*ROW_KEY).alias("row"),
            "scope",
            "start",
            "end",
            "rule",
            *rule_columns,
        )
        .distinct()
    )


def _with_nearby_roles(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``partners``: the other roles found within ``reach`` characters in the same scope.

    The interval join runs as an equi-join on bins of ``reach`` characters. Each bin is first
    aggregated to one extent per role, so a part joins only a few rows however dense its scope is.
    No match is lost or added, because the search interval is too wide to fit between two parts of
    one bin.
    """

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / reach), floor(high / reach)))

    start, end = col("start"), col("end")
    extents = (
        parts.withColumn("stretch", explode_bins(start, end))
        .groupBy("row", "scope", "stretch", col("role").alias("partner"))
        .agg(F.min(start).alias("low"), F.max(end).alias("high"))
    )
    is_near = (col("low") <= end + reach) & (col("high") >= start - reach)
    partner = when(is_near & (col("partner") != col("role")), col("partner"))
    return (
        parts.withColumn("stretch", explode_bins(start - reach, end + reach))
        .join(extents, ["row", "scope", "stretch"])
        .groupBy(*parts.columns)
        .agg(sort_array(collect_set(partner)).alias("partners"))
    )


def find_credentials(
    documents: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add a ``credentials`` array and a ``redacted_text`` column to ``documents``.

    The array holds ``(start, end, kind, role, partners)`` sorted by start, then by the order of
    ``rules``. ``partners`` are the other roles at most ``reach`` characters away in the same
    paragraph or configuration section. A weak secret is reported only with an identifier or an
    endpoint as partner, and a weak identifier or endpoint only with a secret.

    Texts are processed in full, and parts are never linked across rows. Duplicate rows and rows
    with a null or shared id each get the findings for their own text. Null and empty texts have no
    findings, and empty input gives empty output. Other columns pass through, unless their names
    collide with the added ones.
    """
    has_required_partner = when(col("role") == SECRET, size("partners") > 0).otherwise(
        array_contains("partners", SECRET)
    )
    sorted_parts = sort_array(
        collect_list(struct("start", "rule", "end", "kind", "role", "partners"))
    )
    with short_lived_tables(documents.sparkSession) as persist_result:
        findings = persist_result(
            _with_nearby_roles(
                materialize(_extract_credential_parts(documents, rules)), reach
            )
            .filter(~col("weak") | has_required_partner)
            .groupBy("row")
            .agg(
                transform(sorted_parts, lambda part: part.dropFields("rule")).alias(
                    "credentials"
                )
            )
            .select("row.*", "credentials")
        )
    annotated = join_list_findings(documents, findings, "credentials")
    return annotated.withColumn(
        "redacted_text", redact(col("text"), col("credentials"))
    )
