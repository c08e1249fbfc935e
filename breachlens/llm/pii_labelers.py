"""Extraction of candidate PII spans, and the labelers that vote on them.

Patterns are Java regular expressions. Quantifiers are possessive and match only from the start of a
run, so very long runs of letters or digits take linear time and do not overflow the stack.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from breachlens.llm.expressions import let, prefix_scan

# Number of context characters on each side of a span.
CONTEXT_CHARS = 40

# Gazetteers: common given names, institution and title words, street suffixes, email domains,
# role-based mailboxes, payment card prefixes, IBAN country codes, and API key prefixes.
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco George Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María
    Marie Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Petra Philippe
    Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
_INSTITUTIONS = """
    Agency Airport Association Avenue Bank Church City College Commons Company Corporation Council
    Department Foundation Group Hospital Hotel Inc Institute Library License Limited Ltd Ministry
    Museum Office Park Public Republic Road School Society Software States Street University
"""
_STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Square Street St Terrace"
)
_MAIL_DOMAINS = "com de edu es fr gov info io net org uk"
_ROLE_MAILBOXES = "abuse admin contact help info noreply office sales support webmaster"
_CARD_PREFIXES = "34 37 4 51 52 53 54 55 6011 65"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE"
_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk_live_ xoxb-"

# Context keywords indicating that the following number or name is not PII.
_NON_PII_CUES = """
    build chapter invoice isbn licensed order part release serial sku ticket version
"""
_TITLES = (
    "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class Labeler:
    """Labeling function that votes if its pattern matches a candidate or its context, or abstains.

    Attributes:
        name: Labelers with the same name share a reliability estimate.
        vote: 1 for PII, or -1 for non-PII.
        looks_at: Field to search: ``value``, or the context ``before`` or ``after`` it.
        pattern: Regex to search for.
    """

    name: str
    vote: int
    looks_at: str
    pattern: str


@dataclass(frozen=True)
class EntityType:
    """A PII entity type and its detection rules.

    Attributes:
        name: Label for spans of this type.
        needs: Prefilter regex. Texts that do not match it have no candidates and are skipped.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        cues: Keywords that typically precede the entity, used by the context labeler.
        check: Validator that alone decides whether a candidate is accepted. Base types only.
        form, lookalike: Patterns for the positive and negative regex labelers.
        listed, excluded: Patterns for the positive and negative gazetteer labelers.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    form: str | None = None
    lookalike: str | None = None
    listed: str | None = None
    excluded: str | None = None

    @property
    def labelers(self) -> list[Labeler]:
        """The labelers specific to this entity type, followed by those shared by all types."""
        type_labelers = [
            Labeler(f"{self.name} form", 1, "value", self.form),
            Labeler(f"{self.name} lookalike", -1, "value", self.lookalike),
            Labeler(f"{self.name} listed", 1, "value", self.listed),
            Labeler(f"{self.name} excluded", -1, "value", self.excluded),
            Labeler(f"{self.name} cue", 1, "before", _build_cue_pattern(self.cues)),
        ]
        return [
            labeler for labeler in type_labelers if labeler.pattern
        ] + _SHARED_LABELERS


def _build_cue_pattern(cues: str) -> str:
    filler = _regex_alternation("address am at el is le me no number on was")
    return rf"""(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?:[ .:#]+{filler}){{0,2}}[ .:#="']*\z"""


_SHARED_LABELERS = [
    Labeler("impersonal cue", -1, "before", _build_cue_pattern(_NON_PII_CUES)),
    Labeler("end of a longer token", -1, "before", r"[\p{L}\p{N}][-_/]?\z"),
    Labeler("start of a longer token", -1, "after", r"\A[-_/]?[\p{L}\p{N}]"),
]
_MAIL_CUES = "contact correo courriel e-mail email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
_REPEATED_DIGIT_PATTERN = r"\A\D*+(\d)(?:\D*+\1)++\z"

# Base entity types come first. Spans with the same start offset are sorted in this order.
ENTITY_TYPES = (
    EntityType(
        "email",
        needs="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
            r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        cues=_MAIL_CUES,
        check=isnotnull,
        form=r"\A[A-Za-z][^@]{0,63}@",
        listed=rf"\.{_regex_alternation(_MAIL_DOMAINS)}\z",
        excluded=rf"\A{_regex_alternation(_ROLE_MAILBOXES)}@",
    ),
    EntityType(
        "ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="client from host ip",
        check=_has_valid_octets,
        form=r"\A[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}\z",
        excluded=r"\A(?:0|10|127|192\.168|255)\.",
    ),
    EntityType(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte karte mastercard tarjeta visa",
        check=_passes_luhn,
        form=r"\A[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\z",
        lookalike=rf"\A.{{0,13}}\z|{_REPEATED_DIGIT_PATTERN}",
        listed=rf"\A{_regex_alternation(_CARD_PREFIXES)}.{{12}}",
    ),
    EntityType(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        check=lambda value: length(_extract_digits(value)).between(10, 15),
        form=r"\A\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,4}\)?){2,6}\z",
        lookalike=_REPEATED_DIGIT_PATTERN,
    ),
    EntityType(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        cues=_PHONE_CUES,
        form=r"\A(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-]",
        lookalike=_REPEATED_DIGIT_PATTERN,
        excluded=r"\A\(?8(?:00|33|44|55|66|77|88)\D",
    ),
    EntityType(
        "national_id",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        cues="passport security ssn taxpayer",
        form=r"\A(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        lookalike=_REPEATED_DIGIT_PATTERN,
    ),
    EntityType(
        "iban",
        needs="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="account compte cuenta iban konto",
        listed=rf"\A{_regex_alternation(_IBAN_COUNTRIES)}",
    ),
    EntityType(
        "birth_date",
        needs="[0-9]",
        pattern=r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})",
        cues="birth birthday born dob geboren nacida nacido né née",
        lookalike=r"\A(?!.*(?:19|20)[0-9]{2})",
    ),
    EntityType(
        "address",
        needs="[0-9]",
        pattern=r"(?<![0-9.,])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address adresse deliver dirección lives living resides",
        listed=rf" {_regex_alternation(_STREET_SUFFIXES)}\b",
    ),
    EntityType(
        "credential",
        needs="[0-9]",
        pattern=r"(?<![\w-])[\w-]{20,}+",
        cues="apikey bearer key passwd password secret token",
        lookalike=r"\A(?:\D++|[\d_-]++)\z",
        listed=rf"\A{_regex_alternation(_KEY_PREFIXES)}",
    ),
    EntityType(
        "spelled_email",
        needs=r"[\[(]at[\])]",
        pattern=(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
        ),
        cues=_MAIL_CUES,
        listed=rf"\W{_regex_alternation(_MAIL_DOMAINS)}\z",
        excluded=rf"\A{_regex_alternation(_ROLE_MAILBOXES)}\W",
    ),
    EntityType(
        "name",
        needs=" ",
        pattern=(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(_TITLES)} )"
            r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++"
        ),
        cues=f"{_TITLES} author customer name named patient signed",
        lookalike=r"\A(?:\S++ ){4}|(?<!\S)(\S++) \1(?!\S)",
        listed=rf"(?<!\S){_regex_alternation(_GIVEN_NAMES)} ",
        excluded=rf"(?<!\S){_regex_alternation(_INSTITUTIONS)}(?!\S)",
    ),
)
BASE_ENTITY_TYPES = [
    entity_type.name for entity_type in ENTITY_TYPES if entity_type.check
]
LABELER_VOTES = {
    labeler.name: labeler.vote
    for entity_type in ENTITY_TYPES
    for labeler in entity_type.labelers
}

# Additional features for the final classifier. These do not cast votes.
_FEATURE_LABELERS = [
    Labeler("opens a sentence", 0, "before", r"(?:\A|[.!?] |\n)\z"),
    Labeler("follows a colon", 0, "before", r"[:=] ?\z"),
    Labeler("ends a clause", 0, "after", r"\A(?:[,.;\n]|\z)"),
    Labeler("has three parts or more", 0, "value", r"\A\S++ \S++ "),
    Labeler("is long", 0, "value", r"\A.{20}"),
]


def extract_candidates(text: Column) -> Column:
    """Extract all candidate spans from a non-null text as an array of structs.

    Each candidate has ``start`` and ``end`` offsets in code points, its entity type index
    (``kind``), the validation result for base types (``check``), and the names of the matching
    labelers and features (``evidence``).
    """
    groups = []
    for prefilter, entity_types in groupby(
        ENTITY_TYPES, lambda entity_type: entity_type.needs
    ):
        candidates = concat(
            *(
                _extract_candidates_for_type(text, entity_type)
                for entity_type in entity_types
            )
        )
        groups.append(when(text.rlike(prefilter), candidates).otherwise(array()))
    return concat(*groups)


def _extract_candidates_for_type(text: Column, entity_type: EntityType) -> Column:
    def to_candidate(match: Column) -> Column:
        evidence = [
            when(match[labeler.looks_at].rlike(labeler.pattern), labeler.name)
            for labeler in entity_type.labelers + _FEATURE_LABELERS
        ]
        return struct(
            (match.end - length(match.value)).alias("start"),
            lit(ENTITY_TYPES.index(entity_type)).alias("kind"),
            match.end.alias("end"),
            (
                entity_type.check(match.value)
                if entity_type.check
                else lit(None).cast("boolean")
            ).alias("check"),
            array_compact(array(*evidence)).alias("evidence"),
        )

    def build_candidates(values: Column) -> Column:
        matches = let(
            split(text, entity_type.pattern),
            lambda gaps: _add_match_context(values, gaps),
        )
        return when(size(values) > 0, transform(matches, to_candidate)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(entity_type.pattern), 0), build_candidates)


def _add_match_context(values: Column, gaps: Column) -> Column:
    """Add the ``end`` offset and context to each matched ``value``, using the gaps between matches."""
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return transform(
        prefix_scan(segment_lengths, operator.add),
        lambda end, i: struct(
            values[i].alias("value"),
            end.alias("end"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
