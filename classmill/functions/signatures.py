"""Model signatures: the JSON that says which inputs a model takes and what it gives."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, StructType

DOUBLE = "double"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def input_types(schema: StructType, features: Sequence[str]) -> dict[str, str]:
    """What a signature calls each feature's declared type: logical, integer or double."""

    def name_of(kind: DataType) -> str:
        if isinstance(kind, BooleanType):
            return "logical"
        return "integer" if isinstance(kind, IntegralType) else DOUBLE

    return {name: name_of(schema[name].dataType) for name in features}


def signature_json(inputs: Mapping[str, str], classes: Sequence[str]) -> str:
    """The signature of a model that takes inputs of these types and gives a double per class."""
    return json.dumps(
        {
            "inputs": [{"type": kind, "name": name} for name, kind in inputs.items()],
            "outputs": [{"type": DOUBLE, "name": name} for name in classes],
        },
        ensure_ascii=False,
        separators=(",", ":"),
    )


def signature_column(inputs: Mapping[str, str], classes: Column) -> Column:
    """:func:`signature_json` for a table of models that each have their own classes."""

    def entry(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("type"), name.alias("name"))

    listed = F.array(*(entry(kind, F.lit(name)) for name, kind in inputs.items()))
    outputs = F.transform(classes, lambda name: entry(DOUBLE, name))
    return F.to_json(F.struct(listed.alias("inputs"), outputs.alias("outputs")))


def parse_signature_inputs(signature: str) -> Column:
    """A signature's input names in order; null unless it is JSON with a list of named inputs."""
    # The parser stops after the first value. It has read the whole text, as one value, only if it
    # then reaches a second that the text cannot contain: the text's own digest.
    seal = F.sha2(signature, 256)
    parsed = F.from_json(
        F.concat(F.lit("["), signature, F.lit(',{"_seal":"'), seal, F.lit('"}]')),
        "array<struct<inputs: array<struct<name: variant>>, _seal: string>>",
        _STRICT_JSON,
    )
    names = F.get(parsed, 0)["inputs"]["name"]
    are_texts = F.forall(
        names, lambda name: F.schema_of_variant(name).eqNullSafe("STRING")
    )
    is_valid = (
        (F.get(parsed, 1)["_seal"] == seal) & (F.array_size(names) > 0) & are_texts
    )
    return F.when(is_valid, names.cast("array<string>"))
