"""Personal-data normalization and hashing as built-in column expressions.

Everything here stays inside whole-stage code generation: no Python runs per
row. Hashes are SHA-256 hex of the UTF-8 bytes of the normalized text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickback.functions.text import clean, strip_ws

# Mail domains whose local part ignores dots and '+' suffixes.
GMAIL_DOMAINS = ("gmail.com", "googlemail.com")
FIRST_PARTY = "FIRST_PARTY"

ADDRESS_INFO_TYPE = ("struct<hashed_first_name:string,hashed_last_name:string,city:string,state:string,"
                     "country_code:string,postal_code:string>")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized_email(email: Column | str) -> Column:
    """The email text that is hashed, or null when it is not usable.

    Strip white space, lower-case, split at the first '@'. Null when empty,
    without '@' or with nothing after it. For the Gmail domains the local part
    is cut at its first '+' and loses its dots. The local part may be empty.
    """
    e = F.lower(strip_ws(_c(email)))
    at = F.instr(e, "@")
    local = F.substring_index(e, "@", 1)
    domain = F.substr(e, at + 1)
    gmail_local = F.replace(F.substring_index(local, "+", 1), F.lit("."), F.lit(""))
    local_part = F.when(domain.isin(*GMAIL_DOMAINS), gmail_local).otherwise(local)
    usable = (at > 0) & (F.length(domain) > 0)
    return F.when(usable, F.concat(local_part, F.lit("@"), domain))


def hash_email(email: Column | str) -> Column:
    """SHA-256 hex of the normalized email, null when unusable."""
    return F.sha2(normalized_email(email), 256)


def normalized_name(name: Column | str) -> Column:
    """Stripped, lower-cased name; null when blank."""
    return F.nullif(F.lower(strip_ws(_c(name))), F.lit(""))


def hash_name(name: Column | str) -> Column:
    """SHA-256 hex of the normalized name; null when blank."""
    return F.sha2(normalized_name(name), 256)


def country_code(country: Column | str) -> Column:
    """Stripped, upper-cased country; null when blank."""
    return F.upper(clean(country))


def address_info(first_name: Column | str, last_name: Column | str, city: Column | str,
                 state: Column | str, country: Column | str, zip_code: Column | str) -> Column:
    """The address part of an enhanced-conversion identifier (names hashed, rest clean)."""
    return F.struct(
        hash_name(first_name).alias("hashed_first_name"),
        hash_name(last_name).alias("hashed_last_name"),
        clean(city).alias("city"),
        clean(state).alias("state"),
        country_code(country).alias("country_code"),
        clean(zip_code).alias("postal_code"),
    )


def user_identifiers(email: Column | str, first_name: Column | str, last_name: Column | str,
                     city: Column | str, state: Column | str, country: Column | str,
                     zip_code: Column | str) -> Column:
    """0 to 2 first-party identifiers: hashed email, then hashed names with the address.

    The address identifier exists only when the first or the last name hashes.
    """
    hashed_email = hash_email(email)
    email_id = F.when(
        hashed_email.isNotNull(),
        F.struct(
            F.lit(FIRST_PARTY).alias("user_identifier_source"),
            hashed_email.alias("hashed_email"),
            F.lit(None).cast(ADDRESS_INFO_TYPE).alias("address_info"),
        ),
    )
    has_name = normalized_name(first_name).isNotNull() | normalized_name(last_name).isNotNull()
    address_id = F.when(
        has_name,
        F.struct(
            F.lit(FIRST_PARTY).alias("user_identifier_source"),
            F.lit(None).cast("string").alias("hashed_email"),
            address_info(first_name, last_name, city, state, country, zip_code).alias("address_info"),
        ),
    )
    return F.array_compact(F.array(email_id, address_id))
