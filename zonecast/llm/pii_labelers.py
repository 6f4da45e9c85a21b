"""Spark expressions that extract candidate PII spans and compute labeler votes for them."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    flatten,
    floor,
    forall,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from zonecast.functions.numeric import any_of

BASE_KINDS = ("email", "ip", "card", "phone")
# Prior accuracy of each labeler, before fitting on the corpus.
PRIOR_RELIABILITY = {
    "shape": 0.8,
    "check": 0.9,
    "gazetteer": 0.8,
    "cue": 0.9,
    "counter_cue": 0.9,
}
# Regex features of the span and its preceding context, used by the final classifier but not by the labelers.
SPAN_TRAITS = {
    "has_separator": r"[ .()-]",
    "has_capital": r"\p{Lu}",
    "is_long": r"^.{16}",
}
CONTEXT_TRAITS = {
    "is_attached": r"[\p{L}\p{N}_/]\z",
    "is_assigned": r"""[:=][ "']*\z""",
}
_CONTEXT_CHARACTERS = 32

# Gazetteers: common given names, email top-level domains, card issuer prefixes, API key prefixes,
# IBAN country codes and street types.
_GIVEN_NAMES = (
    "Ahmed Ali Alice Ana Andrea Andreas Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Claire Claudia "
    "Daniel David Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica "
    "John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel Maria María Marie Mark Martin "
    "Mary Michael Michel Miguel Mohammed Monika Nicolas Olga Patricia Paul Peter Petra Philippe Pierre Priya "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
_MAIL_DOMAINS = "ca ch com de edu es eu fr gov info io it net nl org uk us"
_CARD_ISSUERS = "34 35 36 37 4 51 52 53 54 55 6011 62 65"
_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb-"
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_STREET_TYPES = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
# Context keywords that precede a person's name, an email address, a phone number or a non-PII identifier.
_HONORIFICS = (
    "Contact Dear Dr Frau Hello Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
)
_MAIL_CUES = "contact e-mail email mail write"
_PHONE_CUES = "call fax mobile phone tel telefon teléfono téléphone"
_COUNTER_CUES = (
    "build checksum commit hash invoice isbn order release serial sku tracking version"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(map(re.escape, words.split()))})"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it at every use in a lambda."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative numbers, using recursive doubling to scale to long arrays."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return bind_once(values, scan)


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _passes_luhn(span: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(span)), ""), weight_digit),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(span)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_phone_length(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


@dataclass(frozen=True)
class SpanFinder:
    """A detection rule and its labeler settings. Candidates are the leftmost non-overlapping matches of ``pattern``.

    A text is searched only if it contains one of the ``hints``, or a digit when ``needs_digit`` is set. A match
    from a ``base`` finder that passes ``check`` is always PII, regardless of the votes. If ``closed`` is set,
    a span missing from the gazetteer gets a negative vote.
    """

    kind: str
    pattern: str
    cues: str
    shape: str | None = None
    lookalike: str | None = None
    check: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    closed: bool = False
    base: bool = False
    needs_digit: bool = False
    hints: tuple[str, ...] = ("",)


# In the base patterns, lookbehinds and possessive quantifiers do not affect the matches; they keep
# matching linear and avoid stack overflows on long runs of characters.
FINDERS = (
    SpanFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_MAIL_CUES,
        shape=r"\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)\.{_regex_alternation(_MAIL_DOMAINS)}$",
        base=True,
        hints=("@",),
    ),
    SpanFinder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address client host ip server",
        lookalike=r"[0-9]{4}",
        check=_has_valid_octets,
        base=True,
        needs_digit=True,
    ),
    SpanFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="amex card carte karte mastercard tarjeta visa",
        shape=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        lookalike=r"^(?:[ -]?[0-9]){0,11}$|^(?:[ -]?[0-9]){20}",
        check=_passes_luhn,
        gazetteer=rf"^{_regex_alternation(_CARD_ISSUERS)}(?:[ -]?[0-9]){{12,15}}$",
        base=True,
        needs_digit=True,
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        shape=r"^\+[0-9]{1,3}[ -]\(?[0-9]{1,4}\)?[ .-][0-9]{3}",
        check=_has_phone_length,
        base=True,
        hints=("+",),
    ),
    SpanFinder(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        cues=_MAIL_CUES,
        shape=r"[\[(]at[\])]| dot ",
        lookalike=r" at [\w.-]+$",
        gazetteer=rf"\b{_regex_alternation(_MAIL_DOMAINS)}$",
        closed=True,
        hints=("[at]", "(at)", " dot "),
    ),
    SpanFinder(
        "phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        cues=_PHONE_CUES,
        shape=r"^\(|^0|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
        lookalike=r"^[1-9][0-9]{1,2}([ .])[0-9]{3}\1[0-9]{3}$|^(?:(?:19|20)[0-9]{2}\b.?)+$",
        needs_digit=True,
    ),
    SpanFinder(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="security ssn taxpayer",
        shape=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
        lookalike=r"^(?:000|666|9)|-00-|0000$",
        needs_digit=True,
    ),
    SpanFinder(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        cues="account compte cuenta iban konto",
        check=_passes_mod_97,
        gazetteer=f"^{_regex_alternation(_IBAN_COUNTRIES)}",
        needs_digit=True,
    ),
    SpanFinder(
        "address",
        rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_regex_alternation(_STREET_TYPES)}\b",
        cues="address at lives ship",
        gazetteer=rf" {_regex_alternation(_STREET_TYPES)}$",
        needs_digit=True,
    ),
    SpanFinder(
        "secret",
        r"(?<![\w.@-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{20,}+(?!@)",
        cues="api_key apikey bearer key password secret token",
        lookalike=r"[a-z]{3}[-_][a-z]{3,}+[-_]",
        gazetteer=f"^{_regex_alternation(_KEY_PREFIXES)}",
        needs_digit=True,
    ),
    SpanFinder(
        "secret",
        r"""(?<=(?i:passw(?:or)?d)["']? ?[=:] ?["']?)[^\s"']{6,}+""",
        cues="account login user username",
        shape=r"[0-9]",
        lookalike=r"^[*<$%{\[]",
        hints=("assw", "ASSW"),
    ),
    SpanFinder(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ (?=\p{{Lu}})(?<!\b{_regex_alternation(_HONORIFICS)} ).\p{{Ll}}++"
        r"(?:[ -]\p{Lu}\p{Ll}++)?",
        cues=f"{_HONORIFICS} name signed",
        lookalike=r"^(\S+) \1\b",
        gazetteer=rf"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
        closed=True,
    ),
)


def _vote(*cases: tuple[Column | None, int]) -> Column:
    """Return the vote of the first true condition, or 0 (abstain) if there is none."""
    return coalesce(
        *(when(condition, vote) for condition, vote in cases if condition is not None),
        lit(0),
    )


def _build_candidate(
    finder_index: int, span: Column, left_context: Column, end: Column
) -> Column:
    finder = FINDERS[finder_index]

    def matches(pattern: str | None) -> Column | None:
        return None if pattern is None else span.rlike(pattern)

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iU)\b{_regex_alternation(keywords)}\b(?:\W+\w+){{0,2}}\W*\z"
        )

    is_valid = finder.check(span) if finder.check else None
    votes = {
        "shape": _vote((matches(finder.lookalike), -1), (matches(finder.shape), 1)),
        "check": _vote((is_valid, 1), (lit(is_valid is not None), -1)),
        "gazetteer": _vote((matches(finder.gazetteer), 1), (lit(finder.closed), -1)),
        "cue": _vote((is_preceded_by(finder.cues), 1)),
        "counter_cue": _vote((is_preceded_by(_COUNTER_CUES), -1)),
    }
    traits = [
        *map(span.rlike, SPAN_TRAITS.values()),
        *map(left_context.rlike, CONTEXT_TRAITS.values()),
    ]
    features = F.array(
        *(votes[name] for name in PRIOR_RELIABILITY),
        *(trait.cast("int") for trait in traits),
    )
    return struct(
        lit(finder_index).alias("finder"),
        (end - length(span)).alias("start"),
        end.alias("end"),
        (is_valid if finder.base and finder.check else lit(finder.base)).alias(
            "is_base"
        ),
        features.alias("features"),
    )


def _find_matches(finder_index: int, text: Column, has_digit: Column) -> Column:
    """Return one finder's candidates, deriving offsets from the lengths of the matches and the gaps between them."""
    finder = FINDERS[finder_index]

    def build_candidates(spans: Column, gaps: Column) -> Column:
        def build_with_context(end: Column, i: Column) -> Column:
            context = right(gaps[i], lit(_CONTEXT_CHARACTERS))
            return bind_once(
                context,
                lambda left_context: _build_candidate(
                    finder_index, spans[i], left_context, end
                ),
            )

        segment_lengths = transform(
            spans, lambda span, i: length(gaps[i]) + length(span)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_with_context)

    def annotate_matches(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            bind_once(
                split(text, finder.pattern), lambda gaps: build_candidates(spans, gaps)
            ),
        )

    passes_prefilter = (
        has_digit if finder.needs_digit else any_of(map(text.contains, finder.hints))
    )
    return when(
        passes_prefilter,
        bind_once(regexp_extract_all(text, lit(finder.pattern), 0), annotate_matches),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text: ``finder``, ``start``, ``end``, ``is_base`` and ``features``.

    Offsets are in code points and ``end`` is exclusive. The features are the labeler votes (-1, 0 or 1),
    followed by the span and context traits. Null text has no candidates.
    """

    def run_finders(has_digit: Column) -> Column:
        matches = F.array(
            *(
                _find_matches(finder_index, text, has_digit)
                for finder_index in range(len(FINDERS))
            )
        )
        return flatten(F.filter(matches, lambda spans: spans.isNotNull()))

    return bind_once(text.rlike("[0-9]"), run_finders)
