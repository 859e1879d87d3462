"""PII formats: how each kind of value is detected, validated, parsed into digits and rendered from new digits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeweave.llm.expressions import let, replace_matches


@dataclass(frozen=True)
class PiiFormat:
    """The regex, parser and renderer for one PII format.

    ``read`` parses text that matches ``pattern`` into a ``make_parsed_value`` struct, or null if it is invalid.
    ``spell(text, digits)`` renders any digits with the same radices as a valid value, preserving the format of ``text``.
    ``context`` holds lookaround assertions that apply only when searching.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]
    context: str = ""


def make_parsed_value(
    digits: Column, radices: Column | Sequence[int] | int, kept: Column | None = None
) -> Column:
    """Build a struct of the ``digits`` to permute, their ``radices``, and ``kept``.

    Each digit must be less than its radix. ``kept`` is the unchanged part of the value, which selects the permutation.
    """
    if isinstance(radices, int):
        radices = F.array_repeat(F.lit(radices), F.size(digits))
    return F.struct(
        digits.cast("array<int>").alias("digits"),
        F.lit(radices).cast("array<int>").alias("radices"),
        (F.lit("") if kept is None else kept).alias("kept"),
    )


_DIGIT, _SYMBOL = "[0-9]", "[0-9A-Za-z]"
# Dates are permuted within the 73,049 days from 1900 to 2099, encoded as two digits with these radices.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Card number prefixes of the major networks.
_CARD_NETWORKS = "^(?:2[2-7]|[3-6])"
_SIGNIFICANT_HEX = r"[1-9A-Fa-f]\p{XDigit}*"
# Country codes by IBAN length, used to find the end of an IBAN that contains spaces.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# Country calling codes: the known one- and two-digit codes, falling back to three digits.
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_digits(template: Column, digits: Column) -> Column:
    return replace_matches(template, _DIGIT, digits.cast("array<string>"))


def _base_code_point(symbol: Column) -> Column:
    return (
        F.when(symbol <= "9", ord("0"))
        .when(symbol <= "Z", ord("A"))
        .otherwise(ord("a"))
    )


def _parse_symbols(text: Column, kept: Column) -> Column:
    symbols = _extract_all(text, _SYMBOL)
    digits = F.transform(
        symbols, lambda symbol: F.ascii(symbol) - _base_code_point(symbol)
    )
    return make_parsed_value(
        digits,
        F.transform(symbols, lambda symbol: F.when(symbol <= "9", 10).otherwise(26)),
        kept,
    )


def _replace_symbols(template: Column, digits: Column) -> Column:
    symbols = F.zip_with(
        _extract_all(template, _SYMBOL),
        digits,
        lambda symbol, digit: F.char(_base_code_point(symbol) + digit),
    )
    return replace_matches(template, _SYMBOL, symbols)


def _parse_email(text: Column) -> Column:
    return _parse_symbols(
        F.substring_index(text, "@", 1), F.lower(F.substring_index(text, "@", -1))
    )


def _render_email(text: Column, digits: Column) -> Column:
    return F.concat_ws(
        "@",
        _replace_symbols(F.substring_index(text, "@", 1), digits),
        F.substring_index(text, "@", -1),
    )


def _parse_hex(text: Column) -> Column:
    return make_parsed_value(
        F.transform(_extract_all(text, _SYMBOL), lambda symbol: F.conv(symbol, 16, 10)),
        16,
    )


def _match_case(text: Column, rendered: Column) -> Column:
    return F.when(text.rlike("[A-F]"), rendered).otherwise(F.lower(rendered))


def _render_hex(text: Column, digits: Column) -> Column:
    return _match_case(
        text,
        replace_matches(text, _SYMBOL, F.transform(digits, lambda digit: F.hex(digit))),
    )


def _luhn_sum(digits: Column) -> Column:
    terms = F.transform(F.reverse(digits), lambda digit, idx: digit * (1 + idx % 2))
    return F.aggregate(
        terms,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )


def _parse_card(text: Column) -> Column:
    def parse_if_valid(digits: Column) -> Column:
        inner_digits = F.slice(digits, 2, F.size(digits) - 2)
        return F.when(
            _luhn_sum(digits) % 10 == 0,
            make_parsed_value(inner_digits, 10, kept=text.substr(1, 1)),
        )

    return let(_extract_all(text, _DIGIT).cast("array<int>"), parse_if_valid)


def _render_card(text: Column, digits: Column) -> Column:
    payload = F.array_prepend(digits, text.substr(1, 1).cast("int"))
    return _replace_digits(
        text,
        F.array_append(
            payload, F.pmod(-_luhn_sum(F.array_append(payload, 0)), F.lit(10))
        ),
    )


def _find_card_in_groups(text: Column) -> Column:
    """Find a valid ``card`` and its ``start`` in a sequence of four-digit groups, preferring major networks."""

    def build_candidate(start: Column) -> Column:
        card = F.substr(text, start, F.lit(19))
        return F.struct(
            ~card.rlike(_CARD_NETWORKS), start.alias("start"), card.alias("card")
        )

    candidates = F.transform(
        F.sequence(F.lit(1), F.length(text) - 18, F.lit(5)), build_candidate
    )
    return F.array_min(
        F.filter(
            candidates, lambda candidate: _parse_card(candidate["card"]).isNotNull()
        )
    )


def _parse_card_in_groups(text: Column) -> Column:
    return let(_find_card_in_groups(text)["card"], _parse_card)


def _render_card_in_groups(text: Column, digits: Column) -> Column:
    def replace_card(card_match: Column) -> Column:
        return F.overlay(
            text, _render_card(card_match["card"], digits), card_match["start"]
        )

    return let(_find_card_in_groups(text), replace_card)


def _iban_pattern() -> str:
    country_patterns = (
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _iban_remainder(prefix: Column, account: Column) -> Column:
    values = F.transform(
        _extract_all(F.concat(account, prefix), _SYMBOL),
        lambda symbol: F.conv(symbol, 36, 10).cast("int"),
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _parse_iban(text: Column) -> Column:
    account = F.substr(text, F.lit(5))
    return F.when(
        _iban_remainder(text.substr(1, 4), account) == 1,
        _parse_symbols(account, text.substr(1, 2)),
    )


def _render_iban(text: Column, digits: Column) -> Column:
    country = text.substr(1, 2)
    account = _replace_symbols(F.substr(text, F.lit(5)), digits)
    return F.format_string(
        "%s%02d%s",
        country,
        98 - _iban_remainder(F.concat(country, F.lit("00")), account),
        account,
    )


def _parse_ssn(text: Column) -> Column:
    area, group, serial = (F.split(text, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        make_parsed_value(
            F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
            [898, 99, 9999],
        ),
    )


def _render_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _calling_code(text: Column) -> Column:
    return F.regexp_extract(text, rf"^(?:{_COUNTRY_CODE}|1(?=(?:\D*\d){{10}}))?", 0)


def _national_number(text: Column) -> Column:
    return F.substr(text, F.length(_calling_code(text)) + 1)


def _parse_phone(text: Column) -> Column:
    return make_parsed_value(_extract_all(_national_number(text), _DIGIT), 10)


def _render_phone(text: Column, digits: Column) -> Column:
    return F.concat(
        _calling_code(text), _replace_digits(_national_number(text), digits)
    )


def _select_by_width(group: Column, *choices: int) -> Column:
    return F.element_at(F.lit(list(choices)), F.length(group))


def _parse_ip_address(text: Column) -> Column:
    octets = F.split(text, r"\.")
    digits = F.transform(
        octets, lambda octet: octet.cast("int") - _select_by_width(octet, 0, 10, 100)
    )
    is_valid = (F.array_min(digits) >= 0) & (
        F.array_max(octets.cast("array<int>")) <= 255
    )
    return F.when(
        is_valid,
        make_parsed_value(
            digits,
            F.transform(octets, lambda octet: _select_by_width(octet, 10, 90, 156)),
        ),
    )


def _render_ip_address(text: Column, digits: Column) -> Column:
    octets = F.zip_with(
        F.split(text, r"\."),
        digits,
        lambda octet, digit: digit + _select_by_width(octet, 0, 10, 100),
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _strip_first_group(text: Column) -> Column:
    return F.substr(text, F.lit(5))


def _min_value_for_width(group: Column) -> Column:
    return _select_by_width(group, 0x1, 0x10, 0x100, 0x1000)


def _parse_ipv6_address(text: Column) -> Column:
    """Parse an IPv6 address. Leading zeros and all-zero groups are left as is, so all abbreviations parse the same."""
    groups = _extract_all(_strip_first_group(text), _SIGNIFICANT_HEX)
    digits = F.transform(
        groups,
        lambda group: F.conv(group, 16, 10).cast("int") - _min_value_for_width(group),
    )
    n_double_colons = F.size(_extract_all(text, "::"))
    n_groups = F.size(_extract_all(text, f"{_SYMBOL}+"))
    is_valid = F.when(n_groups == 8, n_double_colons == 0).otherwise(
        n_double_colons == 1
    )
    return F.when(
        is_valid,
        make_parsed_value(
            digits, F.transform(groups, lambda group: 15 * _min_value_for_width(group))
        ),
    )


def _render_ipv6_address(text: Column, digits: Column) -> Column:
    suffix = _strip_first_group(text)
    groups = F.zip_with(
        _extract_all(suffix, _SIGNIFICANT_HEX),
        digits,
        lambda group, digit: F.hex(digit + _min_value_for_width(group)),
    )
    return _match_case(
        text,
        F.concat(text.substr(1, 4), replace_matches(suffix, _SIGNIFICANT_HEX, groups)),
    )


def _make_date_format(pattern: str, date_format: str) -> PiiFormat:
    n_blocks, block_days = _DAY_RADICES

    def encode_day(day: Column) -> Column:
        return F.when(
            day.between(0, n_blocks * block_days - 1),
            make_parsed_value(
                F.array(F.floor(day / block_days), day % block_days), _DAY_RADICES
            ),
        )

    def parse_date(text: Column) -> Column:
        return let(
            F.datediff(F.try_to_date(text, date_format), F.lit(_FIRST_DAY)), encode_day
        )

    def render_date(_: Column, digits: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(_FIRST_DAY), digits[0] * block_days + digits[1]),
            date_format,
        )

    return PiiFormat("date", pattern, parse_date, render_date)


# In order of precedence: dates with slashes or hyphens are parsed month first whenever that gives a valid date.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _parse_email,
        _render_email,
    ),
    PiiFormat(
        "access_token",
        r"\p{XDigit}{32,128}",
        _parse_hex,
        _render_hex,
        context=r"(?=\p{XDigit}{32})(?<=(?i:token|secret|key|password)\W{1,6})",
    ),
    PiiFormat("iban", _iban_pattern(), _parse_iban, _render_iban),
    PiiFormat(
        "card",
        r"\d{4}(?:[ -]\d{4}){4,6}(?![./-]\d| \d{4}(?!\d|[./-]\d\d?\b))",
        _parse_card_in_groups,
        _render_card_in_groups,
        context=r"(?<!\d\.)",
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _render_card,
        context=r"(?<!\d\.)",
    ),
    PiiFormat("social_security", r"\d{3}-\d\d-\d{4}", _parse_ssn, _render_ssn),
    PiiFormat(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _parse_ip_address,
        _render_ip_address,
        context=r"(?<!\d\.)",
    ),
    PiiFormat(
        "ipv6_address",
        r"(?:[23]\p{XDigit}|[Ff][C-Ec-e])\p{XDigit}{2}(?:::?\p{XDigit}{1,4}){1,7}+(?!::?\p{XDigit}|\.\d)",
        _parse_ipv6_address,
        _render_ipv6_address,
    ),
    PiiFormat(
        "mac_address",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})",
        _parse_hex,
        _render_hex,
        context=r"(?=..:)(?<!\b\p{XDigit}{2}:)",
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _parse_phone,
        _render_phone,
    ),
    PiiFormat(
        "phone", r"\+[1-9](?:[ .()-]{0,2}\d){7,14}(?!\.\d)", _parse_phone, _render_phone
    ),
    _make_date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _make_date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    _make_date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _make_date_format(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    _make_date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    _make_date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    _make_date_format(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    _make_date_format(r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    _make_date_format(r"\d\d-\d\d-\d{4}", "MM-dd-yyyy"),
    _make_date_format(r"\d\d-\d\d-\d{4}", "dd-MM-yyyy"),
    _make_date_format(rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    _make_date_format(rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    _make_date_format(rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "MMM d, yyyy"),
    _make_date_format(rf"\d\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
)
