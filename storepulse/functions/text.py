"""String expressions: trimming, CSV field counting and CSV field parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters U+0000 to U+0020: the set Java's String.trim removes.
# A no-break space (U+00A0) is not among them and stays.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# A double-quoted part, quotes pairing from the left. Deleting every match
# leaves the commas that separate fields (an unpaired quote stays, and the
# commas after it count).
_QUOTED_PART = '"[^"]*"'


def as_column(c: Column | str) -> Column:
    """A column name or a Column, as a Column."""
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing U+0000..U+0020; NULL stays NULL."""
    return F.btrim(as_column(c), F.lit(CONTROL_CHARS))


def _commas(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))


def csv_field_count(c: Column | str) -> Column:
    """Number of comma-separated fields, counting commas outside quoted parts.

    A blank line has one field. An unpaired quote does not open a quoted part.
    Lines without a quote (about half) skip the regular expression.
    """
    c = as_column(c)
    unquoted = F.regexp_replace(c, _QUOTED_PART, "")
    return F.when(~c.contains('"'), _commas(c)).otherwise(_commas(unquoted)) + F.lit(1)


# A field is everything up to the next comma outside quoted parts, which pair
# as in ``csv_field_count``: every line has as many fields as it counts.
_FIELD = '((?:"[^"]*"|[^",]+|")*+),'


def _unquoted(field: Column) -> Column:
    """A field without its enclosing quotes, inner quotes undoubled; NULL if empty."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def parse_csv_fields(c: Column | str, ddl: str) -> Column:
    """Parse one CSV line into a struct of string fields named by ``ddl``.

    Quotes around a whole field are removed; others stay, as does white space.
    Empty and missing fields are NULL."""
    names = [field.split()[0].strip("`") for field in ddl.split(",")]
    fields = F.transform(F.regexp_extract_all(F.concat(as_column(c), F.lit(",")), F.lit(_FIELD), F.lit(1)), _unquoted)
    # The lambda splits a line once, however many fields are used.
    row = F.transform(F.array(fields), lambda f: F.struct(*[F.get(f, F.lit(i)).alias(n) for i, n in enumerate(names)]))
    return F.get(row, F.lit(0))


def csv_line(*columns: str) -> Column:
    """Columns as one CSV line, readable by :func:`parse_csv_fields`.

    Only fields holding a comma or a double quote are quoted. NULL is written
    as nothing, and a line break within a field as one space.
    """
    def field(name: str) -> Column:
        text = F.regexp_replace(F.coalesce(F.col(name), F.lit("")), r"\r\n|\r|\n", " ")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.contains(",") | text.contains('"'), quoted).otherwise(text)

    return F.concat_ws(",", *map(field, columns))
