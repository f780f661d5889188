"""Format-preserving pseudonyms for personal data, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ten digits as written in North America, whatever the area code.
TEN_DIGITS = r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
#: Country calling codes; none begins another.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
#: One more digit of an international number, unless a network address or a date begins there.
NEXT = r"(?:(?! (?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9]))[ ./()-]{0,2}[0-9])"
#: Phone numbers: international, with the country's length where it is fixed; North American; with
#: a leading 0 as in France, Britain and Germany, but not a card's 4-6-5 digits; Spanish.
PHONES = (
    rf"\+(?:[17]{NEXT}{{10}}|3[34]{NEXT}{{9}}|3[34] ?\(0\){NEXT}{{9}}|44(?: ?\(0\))?{NEXT}{{9,10}}|(?![17]|3[34]|44){COUNTRY}{NEXT}{{6,12}})",
    TEN_DIGITS,
    r"0[1-9](?:[ .-][0-9]{2}){4}",
    r"\(?0(?:[0-9]{2}\)?[ -][0-9]{4}[ -][0-9]{4}|[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}|[0-9]{4}\)?[ -][0-9]{3}[ -][0-9]{3})",
    r"(?![0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![0-9]))\(?0[0-9]{2,4}\)?[ /-][0-9]{5,8}",
    r"[6-9][0-9]{2}(?:(?:[ -][0-9]{3}){2}|(?:[ -][0-9]{2}){3})",
)
#: What a phone number keeps: its country code, a leading 0, and the first digit of Spanish numbers.
PHONE_HEAD = rf"^(?:\+34[ ./()-]{{0,2}}[0-9]|\+{COUNTRY}(?: ?\(0\))?|(?!{TEN_DIGITS}$)\(?[06-9])"
#: What may be personal, by kind.  A match is replaced only if it is valid for its kind.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])",
    "phone": rf"(?<![0-9])(?:{'|'.join(PHONES)})(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|(?=[a-f]*[0-9])[0-9a-f]{16,128})(?![A-Za-z0-9])",
}
PATTERN = "|".join(KINDS.values())
#: Every match has one of these; most texts have none, and this is found sooner.
HINT = "[0-9@]|AKIA"
#: Feistel rounds; each changes half of a value's places by a keyed hash of the other half.
ROUNDS = 8
#: Dates are permuted among the 17 * 4297 days from 1900 to 2099.
FIRST_DAY, DAY_SIZES = "1900-01-01", (17, 4297)


def permuted(values: Column, sizes: Column, key: str, back: bool = False) -> Column:
    """A keyed permutation of the arrays whose i-th number lies in 0 to sizes[i] - 1.

    `back` undoes it.
    """

    def turn(now: Column, step: Column) -> Column:
        other = F.array_join(F.filter(now, lambda _, i: i % 2 != step % 2).cast("array<string>"), ",")

        def move(value: Column, i: Column) -> Column:
            text = F.concat_ws("|", F.lit(key), step.cast("string"), i.cast("string"), other)
            draw = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")
            size = F.get(sizes, i)
            return F.when(i % 2 == step % 2, F.pmod(value - draw if back else value + draw, size)).otherwise(value)

        return F.transform(now, move)

    steps = F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(steps, values.cast("array<long>"), turn)


def _base(code: Column) -> Column:
    """First character of the code's class: digits, capitals, small letters; others stand alone."""
    return F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)


def _signs(text: Column, key: str, back: bool, letters: int = 26) -> Column:
    """Permute digits among digits and letters among the first `letters` of their case."""
    codes = F.transform(F.split(text, ""), F.ascii)
    sizes = F.transform(codes, lambda c: F.when(_base(c) == 48, 10).when(_base(c).isin(65, 97), letters).otherwise(1))
    moved = permuted(F.transform(codes, lambda c: c - _base(c)), sizes, key, back)
    return F.array_join(F.zip_with(moved, codes, lambda m, c: F.char(m + _base(c))), "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(text: Column, digits: Column) -> Column:
    """The text with its digits replaced by `digits`, in order."""
    signs = F.transform(
        F.split(text, ""),
        lambda c, i: F.when(c.between("0", "9"), F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), i + 1))), F.lit(1))).otherwise(c),
    )
    return F.array_join(signs, "")


def _check_sum(digits: Column) -> Column:
    """Luhn's sum: every second digit from the right counts double, less nine above nine."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _replaced(found: Column, key: str, back: bool) -> Column:
    """The pseudonym of one match, or the match itself if it is not valid."""
    at = F.instr(found, "@")
    email = F.concat(_signs(F.substring(found, F.lit(1), at - 1), key + "email", back), F.substring(found, at, F.length(found)))

    parts = F.split(found, r"\.")
    address = F.array_join(
        permuted(parts.cast("array<long>"), F.array(*[F.lit(256)] * 4), key + "address", back).cast("array<string>"), "."
    )
    octets = F.forall(parts, lambda x: x.rlike("^(0|[1-9][0-9]{0,2})$") & (x.cast("int") < 256))

    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    high, low = DAY_SIZES
    moved = permuted(F.array(F.floor(day / low), day % low), F.array(F.lit(high), F.lit(low)), key + "date", back)
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved[0] * low + moved[1]).cast("int")).cast("string")

    digits = _digits(found)
    head = _digits(F.regexp_extract(found, PHONE_HEAD, 0))
    free = F.substring(digits, F.length(head) + 1, F.length(digits))
    phone = _refilled(found, F.concat(head, _signs(free, key + "phone", back)))

    body = _signs(F.substring(digits, F.lit(1), F.length(digits) - 1), key + "card", back)
    card = _refilled(found, F.concat(body, F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))

    secret = F.when(
        found.startswith("AKIA"), F.concat(F.lit("AKIA"), _signs(F.substring(found, 5, 16), key + "secret", back))
    ).otherwise(_signs(found, key + "secret", back, letters=6))
    full = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in KINDS.items()}
    return (
        F.when(full["email"], email)
        .when(full["address"], F.when(octets, address))
        .when(full["date"], date)
        .when(full["phone"], phone)
        .when(full["card"], F.when(_check_sum(digits) % 10 == 0, card))
        .when(full["secret"], secret)
    )


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """Replace mail addresses, network addresses, dates, phone and card numbers and secrets.

    docs needs doc_id and text.  Returns doc_id, text and n_replaced.  Each valid value is
    permuted within its format under the secret `key`: cards keep a right check digit,
    dates stay dates from 1900 to 2099, phone numbers keep their country code or leading 0,
    letters and digits keep their kind.  So equal
    values stay equal across documents, different ones stay different, and whoever has the
    key can undo it (`back`).  Invalid look-alikes stay.  A null text stays null.
    """
    text = F.col("text")
    found = F.transform(
        F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)),
        lambda m: F.struct(m.alias("old"), _replaced(m, key, back).alias("new")),
    )
    marked = docs.select("doc_id", "text", F.when(text.rlike(HINT) & text.rlike(PATTERN), found).alias("found"))
    joined = F.array_join(
        F.zip_with(F.split("text", PATTERN, -1), "found", lambda rest, m: F.concat(rest, F.coalesce(m["new"], m["old"], F.lit("")))), ""
    )
    return marked.select(
        "doc_id",
        F.when(F.col("found").isNull(), F.col("text")).otherwise(joined).alias("text"),
        F.when(F.col("found").isNull(), 0).otherwise(F.size(F.filter("found", lambda m: m["new"].isNotNull()))).cast("long").alias("n_replaced"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The session's setting spark.loanscope.pseudonymKey holds the key.
    """
    key = spark.conf.get("spark.loanscope.pseudonymKey", "example key")
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
