"""Detect personally identifiable information (PII) in text with regular expressions.

A single pattern splits each text into matches and the gaps between them, so matches never overlap
and replacements can be substituted without tracking offsets.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from spokewise.llm import names
from spokewise.llm.rows import let
from spokewise.operators.shaping import with_pushdown_barrier

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_NAME = r"(?:[OD]['’]|Ma?c)?\p{Lu}[\p{Ll}\p{M}]+"


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for one entity type: a `lead` prefix to preserve, then the `value` to replace."""

    kind: str
    lead: str
    value: str


# If two patterns match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,16}\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?:=["']?| ?[=:] ?["'])""",
        r"""(?=[^\s"']{6})[^\s"']*[\p{L}\p{N}]""",
    ),
    EntityPattern(
        "secret",
        r"(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?",
        r"""(?=[^\s"']{6})(?=[^\s"'\d]{0,64}\d)[^\s"']*[\p{L}\p{N}]""",
    ),
    EntityPattern("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    EntityPattern("secret", "gh[opsu]_|sk_live_|sk-", "[A-Za-z0-9]{20,}"),
    EntityPattern(
        "secret", "AIza|xox[abprs]-|glpat-|github_pat_", r"[\w-]{19,}[A-Za-z0-9]"
    ),
    EntityPattern("secret", "eyJ", r"[\w-]{8,}+\.eyJ[\w-]++\.[\w-]*[A-Za-z0-9]"),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){1,5}(?: ?\d{1,3})?",
    ),
    EntityPattern(
        "card",
        "",
        r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ipv6", "", rf"{_HEXTET}(?::{_HEXTET}){{7}}"),
    EntityPattern(
        "ipv6", "", rf"[23]\p{{XDigit}}{{3}}:(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}}"
    ),
    EntityPattern(
        "phone", r"\+1[ .-]?|1[.-]|", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+(?:[17]|\d{2,3}(?=[ .-])|\d{2})[ .-]?",
        r"\(?\d(?:\)?[ .-]?\d){6,11}",
    ),
    EntityPattern(
        "phone",
        r"(?i:phone|telephone|tel\.?|mobile|fax): ?(?:1[ .-])?",
        r"\(?\d(?:\)?[ ./-]?\d){6,11}(?![ ./-]?\d)",
    ),
    EntityPattern(
        "street",
        "",
        rf"[1-9]\d{{0,4}} (?:{_NAME} ){{1,3}}(?:{'|'.join(names.STREET_TYPES)})",
    ),
)

# Entity types whose separators are just formatting: `716-555-0100` equals `(716) 555 0100`.
GROUPED_KINDS = ("card", "iban", "phone", "ssn")
CASELESS_KINDS = ("email", "ipv6")

_TITLES = [title for titles in names.TITLES.values() for title in titles]
_GIVEN_NAME = "|".join(name for pool in names.GIVEN_NAMES.values() for name in pool)
_NAME_PREFIX = (
    rf"(?:(?:{'|'.join(_TITLES)})\.? ){{1,3}}|(?:{_GIVEN_NAME})[ -](?:\p{{Lu}}\. )?"
)
_MIDDLE_NAMES = rf"(?:(?:{_GIVEN_NAME})[ -](?:\p{{Lu}}\. )?){{0,3}}"
# Both start with a cheap lookaround to skip the long alternations for a sentence's first word.
_GUARDED_NAME_PREFIX = rf"(?=\S{{1,32}}[ -]\p{{Lu}})(?:{_NAME_PREFIX})"
_AFTER_INTRODUCTION = rf"(?<=[^.!?] )(?<=(?iu:{'|'.join(names.INTRODUCTIONS)}) )"
_PERSON = rf"(?=\p{{Lu}}){_WORD_START}(?:{_GUARDED_NAME_PREFIX}|{_AFTER_INTRODUCTION}){_MIDDLE_NAMES}{_NAME}(?:[ -]{_NAME})?{_WORD_END}"

# All entity patterns share three invariants that let the search skip most prose: no match starts
# with a plain word, none spans lines, and each contains one of these hint characters or prefixes.
_PLAIN_WORD = r"\p{L}{1,19}+[,.]?+\s(?![=:])"
_ENTITY_HINT_CHAR = r"[\d@=:_-]"
_ENTITY_HINT_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ")

_ANY_ENTITY = "|".join(
    f"(?:{pattern.lead}){pattern.value}" for pattern in ENTITY_PATTERNS
)
_GUARDED_ENTITY = f"(?!{_PLAIN_WORD})(?:{_ANY_ENTITY})"
_STRUCTURED = f"{_WORD_START}{_GUARDED_ENTITY}{_WORD_END}"
_STRUCTURED_OR_NAME = f"{_WORD_START}(?:{_GUARDED_ENTITY}|{_NAME}){_WORD_END}"


def extract_structured_entities(text: Column) -> Column:
    """Extract all substrings that match one of the `ENTITY_PATTERNS`, in order."""

    def may_contain_entity(line: Column) -> Column:
        return reduce(
            or_,
            map(line.contains, _ENTITY_HINT_PREFIXES),
            line.rlike(_ENTITY_HINT_CHAR),
        )

    candidate_lines = F.filter(split(text, "\n"), may_contain_entity)
    return regexp_extract_all(array_join(candidate_lines, "\n"), lit(_STRUCTURED), 0)


def split_around_matches(text: Column, has_people: Column) -> Column:
    """Split the text into the segments before, between and after its `matches`."""
    with_names = split(text, _STRUCTURED_OR_NAME)
    return when(has_people, with_names).otherwise(split(text, _STRUCTURED))


def first_matching_pattern(
    value: Column, patterns: dict[str, str], default: str
) -> Column:
    """Return the name of the first of `patterns` found in `value`, or `default` if none is."""
    cases = (when(value.rlike(pattern), name) for name, pattern in patterns.items())
    return coalesce(*cases, lit(default))


def _extract_name_words(text: Column) -> Column:
    """Extract each `word` of the text's full names, inferring a first name's `gender` from the title."""
    title_patterns = {
        gender: rf"^(?:{'|'.join(titles)})\b" for gender, titles in names.TITLES.items()
    }

    def parse_name(full_name: Column) -> Column:
        def annotate_words(words: Column) -> Column:
            def annotate_word(word: Column, index: Column) -> Column:
                is_first_name = (index == 0) & (size(words) > 1)
                gender = when(
                    is_first_name,
                    first_matching_pattern(full_name, title_patterns, "unknown"),
                )
                return struct(
                    word.alias("word"), gender.otherwise("unknown").alias("gender")
                )

            return transform(words, annotate_word)

        words = regexp_extract_all(full_name, lit(_NAME), 0)
        return let(array_except(words, lit(_TITLES)), annotate_words)

    full_names = array_distinct(regexp_extract_all(text, lit(_PERSON), 0))
    return flatten(transform(full_names, parse_name))


def _classify_match(match: Column) -> Column:
    """Return the `kind` and `lead` of the first pattern that fully matches, or null for a plain word."""

    def try_pattern(pattern: EntityPattern) -> Column:
        anchored_regex = f"^({pattern.lead}){pattern.value}$"
        lead = regexp_extract(match, anchored_regex, 1).alias("lead")
        return when(
            match.rlike(anchored_regex), struct(lit(pattern.kind).alias("kind"), lead)
        )

    return coalesce(*map(try_pattern, ENTITY_PATTERNS))


def matches(texts: DataFrame) -> DataFrame:
    """Return one row per match in `text`, keyed by `key` and `place`, with its `lead` and `value`.

    A person is detected as a known given name, a title or an introductory phrase, followed by
    capitalised words. When `has_people` is true, every occurrence of a word from those names is an
    entity of `kind` "name", and other capitalised words are matches with a null kind. `entity` is
    the normalized value, used to identify mentions of the same entity.
    """
    has_people = size("people") > 0
    text = col("text")
    value = col("value")
    kind = col("kind")
    with_names = regexp_extract_all(text, lit(_STRUCTURED_OR_NAME), 0)

    def annotate_match(match: Column) -> Column:
        genders = F.filter("people", lambda name: name.word == match).gender
        return struct(match.alias("match"), array_min(genders).alias("gender"))

    annotated = transform(
        when(has_people, with_names).otherwise(extract_structured_entities(text)),
        annotate_match,
    )
    exploded = (
        with_pushdown_barrier(texts, people=_extract_name_words(text))
        .select(
            "key",
            has_people.alias("has_people"),
            posexplode(annotated).alias("place", "found"),
        )
        .select("key", "has_people", "place", "found.*")
    )
    lead = coalesce("shape.lead", lit(""))
    entity = (
        when(kind.isin(*GROUPED_KINDS), regexp_replace(value, "[^A-Z0-9]", ""))
        .when(kind.isin(*CASELESS_KINDS), lower(value))
        .when(kind.isNotNull(), value)
    )
    return (
        with_pushdown_barrier(exploded, shape=_classify_match(col("match")))
        .select(
            "key",
            "has_people",
            "place",
            coalesce("shape.kind", when(col("gender").isNotNull(), "name")).alias(
                "kind"
            ),
            "gender",
            lead.alias("lead"),
            substr(col("match"), length(lead) + 1).alias("value"),
        )
        .withColumn("entity", entity)
    )
