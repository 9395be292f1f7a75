"""Column expressions that generate format-preserving surrogate values for entities.

All random choices derive from a `seed` column, so the same seed produces the same value.
"""

import hmac
import string
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    decode,
    element_at,
    initcap,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spokewise.llm import names
from spokewise.llm.entities import CASELESS_KINDS, GROUPED_KINDS, first_matching_pattern
from spokewise.llm.rows import let

# Each entry is a character class followed by the inclusive bounds of its replacement range.
# Letters in other scripts fall back to Latin so that none is left unmasked.
ALPHABETS = (
    (r"\p{N}", "0", "9"),
    (r"[\p{IsCyrillic}&&\p{Lu}]", "А", "Я"),
    (r"\p{IsCyrillic}", "а", "я"),
    (r"[\p{IsGreek}&&\p{Lu}]", "Α", "Ρ"),
    (r"\p{IsGreek}", "α", "ρ"),
    (r"\p{IsArabic}", "ا", "غ"),
    (r"\p{IsHan}", "一", "龥"),
    (r"\p{Lu}", "A", "Z"),
    (r"\p{L}", "a", "z"),
)


def _random_index(
    seed: Column, position: Column | int, n_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(n_choices)).cast("int")


def _random_char(
    seed: Column, position: Column | int, alphabet: Column | str
) -> Column:
    alphabet = lit(alphabet)
    return substr(
        alphabet, _random_index(seed, position, F.length(alphabet)) + 1, lit(1)
    )


def _split_chars(value: Column) -> Column:
    return regexp_extract_all(value, lit("(?s)."), 0)


def _map_literal(mapping: dict[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(mapping.items())))


def _scramble(value: Column, seed: Column) -> Column:
    """Replace each letter and digit with a random one of the same script and case."""

    def replace_char(char: Column, position: Column) -> Column:
        def random_in_range(first: str, last: str) -> Column:
            code_point = _random_index(
                seed, position, ord(last) - ord(first) + 1
            ) + ord(first)
            return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

        cases = (
            when(char.rlike(regex), random_in_range(*bounds))
            for regex, *bounds in ALPHABETS
        )
        return coalesce(*cases, char)

    return array_join(transform(_split_chars(value), replace_char), "")


def _random_digits(length: Column, seed: Column) -> Column:
    positions = sequence(lit(1), length)
    return array_join(
        transform(positions, lambda i: _random_char(seed, i, string.digits)), ""
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(char: Column, position: Column) -> Column:
        doubled = translate(char, string.digits, "0246813579")
        return when(position % 2 == 1, doubled).otherwise(char).cast("int")

    digits = transform(_split_chars(reverse(number)), weight_digit)
    return aggregate(digits, lit(0), lambda total, digit: total + digit)


def _fake_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number that preserves the original's first digit and Luhn validity."""

    def append_check_digit(payload: Column) -> Column:
        checksum_diff = _luhn_sum(number) - _luhn_sum(concat(payload, lit("0")))
        return concat(payload, pmod(checksum_diff, lit(10)).cast("string"))

    return let(
        concat(number.substr(1, 1), _random_digits(F.length(number) - 2, seed)),
        append_check_digit,
    )


def _fake_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = iban.substr(1, 2)

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            _split_chars(concat(account, country, lit("00"))), lit(0), update_mod97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(_scramble(substr(iban, lit(5)), seed), build_iban)


def _fake_ipv4(address: Column, seed: Column, slack: int) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if slack:
            return _random_index(seed, position, 256)
        magnitude = F.length(octet) - 1
        return lit([1, 10, 100])[magnitude] + _random_index(
            seed, position, lit([9, 90, 155])[magnitude]
        )

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _fake_ipv6(address: Column, seed: Column) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        is_preserved = (char == ":") | (position == 0)
        return when(is_preserved, char).otherwise(
            _random_char(seed, position, "0123456789abcdef")
        )

    return array_join(transform(_split_chars(address), replace_char), "")


def _fake_email(address: Column, seed: Column, slack: int) -> Column:
    """Generate an email address with the same format and top-level domain."""
    template = concat(lit("x" * slack), regexp_replace(address, r"[^.]+$", ""))
    return concat(_scramble(template, seed), substring_index(address, ".", -1))


def _fake_secret(secret: Column, seed: Column, slack: int) -> Column:
    """Generate a secret with the same format. Hexadecimal secrets stay hexadecimal."""

    def match_alphabet(scrambled: Column) -> Column:
        hex_letters = ("abcdef" * 5)[:26]
        hexadecimal = translate(
            scrambled, string.ascii_letters, hex_letters + hex_letters.upper()
        )
        return when(secret.rlike(r"^\p{XDigit}+$"), hexadecimal).otherwise(scrambled)

    return let(_scramble(concat(secret, lit("x" * slack)), seed), match_alphabet)


def _fake_name(word: Column, gender: Column, seed: Column, slack: int) -> Column:
    """Generate a pronounceable name with the same script and gender as `word`."""
    script = first_matching_pattern(
        word,
        {name: rf"^\p{{Is{name}}}" for name in names.CONSONANTS_AND_VOWELS},
        "Latin",
    )
    consonants, vowels = (
        _map_literal(
            {name: letters[i] for name, letters in names.CONSONANTS_AND_VOWELS.items()}
        )[script]
        for i in range(2)
    )
    suffixes = {
        f"{script_name} {gender_name}": suffix
        for script_name, by_gender in names.NAME_SUFFIXES.items()
        for gender_name, suffix in by_gender.items()
    }
    inferred_gender = first_matching_pattern(
        word, names.GENDERED_SUFFIX_PATTERNS, "unknown"
    )
    gender = when(gender != "unknown", gender).otherwise(inferred_gender)

    def random_syllable(position: Column) -> Column:
        return concat(
            _random_char(seed, position, consonants),
            _random_char(seed, -position, vowels),
        )

    stem = array_join(transform(sequence(lit(1), lit(3 + slack)), random_syllable), "")
    return concat(initcap(stem), _map_literal(suffixes)[concat_ws(" ", script, gender)])


def _fake_street_address(address: Column, seed: Column, slack: int) -> Column:
    """Generate a street address with the same house number length and street type."""
    words = split(address, " ")
    trailing_digits = _scramble(substr(words[0], lit(2)), seed)
    house_number = concat(_random_char(reverse(seed), 0, "123456789"), trailing_digits)
    street_name = _fake_name(words[1], lit("unknown"), seed, slack)
    return concat_ws(" ", house_number, street_name, element_at(words, -1))


def substitute_given_name(word: Column, key: str) -> Column:
    """Map a known given name to another of the same script and gender, or return null if unknown.

    Each pool is sorted by HMAC under `key` and rotated by one, so the mapping has no collisions.
    """
    substitutions = {}
    for pool in names.GIVEN_NAMES.values():
        shuffled = sorted(
            pool, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        substitutions.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return try_element_at(_map_literal(substitutions), word)


def lookalike(
    kind: Column, entity: Column, gender: Column, seed: Column, slack: int
) -> Column:
    """Generate a surrogate with the same kind and format as `entity`.

    `slack` relaxes formats with few possible values: names get that many extra syllables,
    addresses and secrets get extra characters, and IPv4 octets may have any width.
    """
    number = concat(
        _random_char(seed, 0, "2345678"),
        _random_digits(F.length(entity) - 1 + slack, seed),
    )
    return (
        when(kind == "name", _fake_name(entity, gender, seed, slack))
        .when(kind == "email", _fake_email(entity, seed, slack))
        .when(kind == "street", _fake_street_address(entity, seed, slack))
        .when(kind == "card", _fake_card_number(entity, seed))
        .when(kind == "iban", _fake_iban(entity, seed))
        .when(kind == "ipv4", _fake_ipv4(entity, seed, slack))
        .when(kind == "ipv6", _fake_ipv6(entity, seed))
        .when(kind.isin("phone", "ssn"), number)
        .otherwise(_fake_secret(entity, seed, slack))
    )


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the separators or capitalisation of `mention` to `surrogate`."""

    def append_next_char(acc: Column, char: Column) -> Column:
        is_alphanumeric = char.rlike("[A-Z0-9]")
        output = concat(
            acc.done, when(is_alphanumeric, acc.rest.substr(1, 1)).otherwise(char)
        )
        remaining = substr(acc.rest, is_alphanumeric.cast("int") + 1)
        return struct(output.alias("done"), remaining.alias("rest"))

    def match_case(original: Column, replacement: Column) -> Column:
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    mention_chars = _split_chars(mention)
    initial = struct(lit("").alias("done"), surrogate.alias("rest"))
    with_separators = aggregate(
        mention_chars, initial, append_next_char, lambda acc: concat(acc.done, acc.rest)
    )
    capitalised = array_join(
        zip_with(mention_chars, _split_chars(surrogate), match_case), ""
    )
    return (
        when(kind.isin(*GROUPED_KINDS), with_separators)
        .when(kind.isin(*CASELESS_KINDS), capitalised)
        .otherwise(surrogate)
    )
