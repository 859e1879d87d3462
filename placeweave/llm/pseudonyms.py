"""Format-preserving pseudonymization of PII with a keyed Feistel network (Bellare, Rogaway and Spies, 2010).

A valid value is parsed into digits, which are permuted and rendered in the original layout with recomputed check
digits. Given the same secret, equal values get equal pseudonyms across documents and runs, regardless of spacing or
case, and distinct values get distinct pseudonyms. No lookup table is built, so no shuffle is needed.

Pseudonymization is not anonymization: anyone with the key can reverse it. The key derived from the secret appears in
the query plan, so protect plans and event logs like the secret itself.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.evaluation import evaluate_once
from placeweave.llm.expressions import let, null_to_empty, replace_matches
from placeweave.llm.personal_formats import PII_FORMATS, PiiFormat
from placeweave.llm.records import unwrap_records

FEISTEL_ROUNDS = 10


def pseudonymize(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Replace PII throughout each text, and list each replacement's ``kind`` and ``pseudonym`` in ``pseudonyms``.

    The default formats, with the preserved part in parentheses: card numbers that pass the Luhn check (first digit),
    IBANs with a valid checksum (country), issuable US social security numbers, phone numbers (calling code), IPv4
    addresses (width of each octet), global and local IPv6 addresses (first group and width of the others), MAC
    addresses, valid dates from 1900 to 2099, e-mail addresses (domain and non-ASCII letters), and hexadecimal access
    tokens after a keyword such as "token". A space-separated card number is detected among up to three other groups of
    four digits; longer sequences are parsed four groups at a time.

    Matches that fail validation and all other text are unchanged. A null text stays null, with an empty list.
    Rows are processed independently, so ids and duplicate rows do not matter. As in any permutation, a value maps to
    itself with probability 1/N, where N is the number of values in its format.
    """
    if not secret or not formats:
        raise ValueError("a secret and at least one format are needed")
    key = sha256(secret.encode()).hexdigest()
    alternatives = "|".join(
        dict.fromkeys(f"{fmt.context}(?:{fmt.pattern})" for fmt in formats)
    )
    # A match must not be adjacent to other letters or digits, except that a time of day may follow a date.
    pattern = rf"(?<![0-9A-Za-z])(?:{alternatives})(?:(?![0-9A-Za-z])|(?=T\d\d:))"
    text = F.col("record")[text_column]

    def parse_candidate(value: Column) -> Column:
        parse_results = F.array(
            *(
                F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.read(value))
                for fmt in formats
            )
        )
        indexed = F.transform(
            parse_results, lambda parsed, i: parsed.withField("format", i)
        )
        return F.struct(
            value.alias("value"), F.get(F.array_compact(indexed), 0).alias("reading")
        )

    def build_replacement(candidate: Column) -> Column:
        value = candidate["value"]
        parsed = candidate["reading"]
        kind = F.get(F.lit([fmt.kind for fmt in formats]), parsed["format"])

        def format_digits(digits: Column) -> Column:
            branches = (
                F.when(parsed["format"] == i, fmt.spell(value, digits))
                for i, fmt in enumerate(formats)
            )
            return F.coalesce(*branches, value)

        digits = permute_digits(
            parsed["digits"],
            parsed["radices"],
            F.concat_ws("/", F.lit(key), kind, parsed["kept"]),
        )
        return F.struct(
            kind.alias("kind"), let(digits, format_digits).alias("pseudonym")
        )

    candidates = F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)
    records = documents.select(F.struct("*").alias("record"))
    records = records.withColumn(
        "found",
        evaluate_once(
            F.transform(F.transform(candidates, parse_candidate), build_replacement)
        ),
    )
    valid = F.filter("found", lambda candidate: candidate["kind"].isNotNull())
    rewritten = replace_matches(text, pattern, F.col("found.pseudonym"))
    return unwrap_records(
        records,
        {
            text_column: F.when(F.size(valid) > 0, rewritten).otherwise(text),
            "pseudonyms": valid,
        },
    )


def permute_digits(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed permutation over the integer arrays whose elements are less than the corresponding ``radices``.

    The Feistel halves are the even and odd positions. Each round adds a keyed SHA-256 function of one half to the
    other, digit by digit, so it is always invertible.
    """

    def join_with_commas(numbers: Column) -> Column:
        return F.array_join(numbers.cast("array<string>"), ",")

    def apply_round(state: Column, round_number: Column) -> Column:
        def shift_active_half(round_hash: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                shift = F.pmod(F.xxhash64(round_hash, i), radices[i]).cast("int")
                return F.when(
                    i % 2 == round_number % 2, (digit + shift) % radices[i]
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, i: i % 2 != round_number % 2)
        return let(
            F.sha2(
                F.concat_ws(
                    "/",
                    key,
                    round_number.cast("string"),
                    join_with_commas(radices),
                    join_with_commas(fixed_half),
                ),
                256,
            ),
            shift_active_half,
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), digits, apply_round)
