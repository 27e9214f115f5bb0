"""Strict JSON parsing built on Spark's variant type."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tideline.functions.columns import evaluate_once

# Matches a JSON string, or a number that variant parsing would normalize (e.g. 1.50 to 1.5).
_STRING_OR_LOSSY_NUMBER_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"|(-?\d++[.eE][\d.eE+-]*+|-?\d{19,}+|-0)'
)


class JsonDocuments:
    """Parses a JSON string column once per row and provides expressions over the result.

    The expressions apply to `self.rows`. Paths are dot-separated field names.
    """

    def __init__(self, rows: DataFrame, text: str):
        # Spark's parser rejects duplicate keys but ignores trailing content after the first value.
        # A string can't contain its own SHA-256, so the hash is a safe sentinel: it is the second
        # element of `[text, "<hash>"]` only if the text is exactly one JSON value.
        parsed = F.expr(f"""try_parse_json(concat('[', `{text}`, ',"', _seal, '"]'))""")
        validated = F.expr(
            "if(try_variant_get(_envelope, '$[1]', 'string') = _seal, _envelope, NULL)"
        )
        rows = rows.withColumn("_seal", F.sha2(text, 256)).withColumn(
            "_envelope", parsed
        )
        self.rows = rows.withColumn("_envelope", evaluate_once(validated)).drop("_seal")
        self.text = text

    def get(self, path: str, data_type: str) -> Column:
        """Extract the value at `path` ("" for the root) as `data_type`, or null if uncastable."""
        return F.expr(_build_variant_get_sql(path, data_type))

    def is_well_formed(self) -> Column:
        """Check whether the text is a single JSON value with no duplicate keys."""
        return F.expr("_envelope IS NOT NULL")

    def is_object(self, path: str = "") -> Column:
        """Check whether the value at `path` is an object."""
        return F.expr(f"{_build_variant_get_sql(path, 'struct<>')} IS NOT NULL")

    def is_string(self, path: str) -> Column:
        """Check whether the value at `path` is a string."""
        return F.expr(f"{_build_variant_get_sql(path, 'binary')} IS NOT NULL")

    def has(self, path: str) -> Column:
        """Check whether the field exists, even if it is JSON null."""
        return F.expr(f"{_build_variant_get_sql(path, 'variant')} IS NOT NULL")

    def has_value(self, path: str) -> Column:
        """Check whether the field exists and is not JSON null."""
        return F.expr(f"{_build_variant_get_sql(path, 'string')} IS NOT NULL")

    def strings(self, schema: StructType) -> Column:
        """Extract only string values into a struct matching `schema`; null for non-objects."""
        # Strings are the only JSON values that cast to binary.
        binary_struct_sql = _build_variant_get_sql(
            "", _replace_leaf_types(schema, "binary")
        )
        return F.expr(
            f"cast({binary_struct_sql} AS {_replace_leaf_types(schema, 'string')})"
        )

    def string_array(self, path: str) -> Column:
        """Return the array at `path` if all its elements are JSON strings, otherwise null."""
        array_sql = (
            f"cast({_build_variant_get_sql(path, 'array<binary>')} AS array<string>)"
        )
        return F.expr(
            f"if({array_sql} = array_compact({array_sql}), {array_sql}, NULL)"
        )

    def with_texts(self, schema: StructType, output_col: str) -> DataFrame:
        """Add a struct column like `strings`, but keep non-string values as JSON text.

        To preserve the original number formatting, a document is reparsed with its numbers quoted,
        but only if a requested field is numeric. Only numeric fields use the second parse.
        """
        schema_ddl = _replace_leaf_types(schema, "string")

        def build_is_number_sql(path: str) -> str:
            return f"{output_col}{path} IS NULL AND left(_texts{path}, 1) NOT IN ('{{', '[', 't', 'f')"

        def build_text_sql(data_type: DataType, path: str) -> str:
            if not isinstance(data_type, StructType):
                return f"if({build_is_number_sql(path)}, _spelled{path}, _texts{path})"
            fields = (
                f"'{f.name}', {build_text_sql(f.dataType, f'{path}.`{f.name}`')}"
                for f in data_type
            )
            return f"if(_texts{path} IS NULL, NULL, named_struct({', '.join(fields)}))"

        leaf_paths = list(_iter_leaf_paths(schema, ""))
        all_strings = " AND ".join(
            f"{output_col}{path} IS NOT NULL" for path in leaf_paths
        )
        quoted_json = f"""regexp_replace(`{self.text}`, r'{_STRING_OR_LOSSY_NUMBER_PATTERN}', '"$1$2"')"""
        reparsed = (
            f"try_variant_get(try_parse_json({quoted_json}), '$', '{schema_ddl}')"
        )
        has_number = " OR ".join(map(build_is_number_sql, leaf_paths))
        text_struct = F.expr(
            f"if(_spelled IS NULL, _texts, {build_text_sql(schema, '')})"
        )
        return (
            self.rows.withColumn(output_col, self.strings(schema))
            .withColumn(
                "_texts",
                F.expr(
                    f"if({all_strings}, {output_col}, {_build_variant_get_sql('', schema_ddl)})"
                ),
            )
            .withColumn("_spelled", F.expr(f"if({has_number}, {reparsed}, NULL)"))
            .withColumn(output_col, evaluate_once(text_struct))
            .drop("_texts", "_spelled")
        )


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    spark_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    type_mapping = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return F.coalesce(F.try_element_at(type_mapping, spark_type), F.lit("number"))


def _build_variant_get_sql(path: str, data_type: str) -> str:
    path_suffix = f".{path}" if path else ""
    return f"try_variant_get(_envelope, '$[0]{path_suffix}', '{data_type}')"


def _replace_leaf_types(data_type: DataType, leaf_type: str) -> str:
    if not isinstance(data_type, StructType):
        return leaf_type
    fields = (
        f"`{field.name}`: {_replace_leaf_types(field.dataType, leaf_type)}"
        for field in data_type
    )
    return f"struct<{', '.join(fields)}>"


def _iter_leaf_paths(data_type: DataType, path: str) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_paths(field.dataType, f"{path}.`{field.name}`")
    else:
        yield path
