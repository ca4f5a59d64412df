"""Column expressions that validate JSON against the JSON Schema subset used by tool definitions."""

import json
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that identify each type by the first character of its serialized JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": r'^"',
    "number": r"^[-\d]",
    "boolean": r"^[tf]",
    "null": r"^n",
}
# Bound keyword -> (type it applies to, comparison that the value or its length must satisfy).
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of ``<path>: <keyword>``.

    SQL NULL has no violations. Unsupported schema keywords raise ``ValueError``, so that no
    constraint is silently skipped.
    """
    if unsupported := set(schema) - _KEYWORDS - set(_BOUNDS) - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    json_text = F.to_json(value)
    is_type = {
        name: json_text.rlike(pattern) for name, pattern in _TYPE_PATTERNS.items()
    }
    number = F.when(is_type["number"], F.try_variant_get(value, "$", "double"))
    string = F.when(is_type["string"], F.try_variant_get(value, "$", "string"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    is_type["integer"] = is_type["number"] & (number % 1 == 0)
    operands = {
        "number": number,
        "string": F.length(string),
        "array": F.array_size(elements),
    }
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    additional_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(*properties))
    )

    checks = {
        keyword: compare(operands[json_type], schema[keyword])
        for keyword, (json_type, compare) in _BOUNDS.items()
        if keyword in schema
    }
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks["type"] = F.array_max(
            F.array(*(is_type[name] for name in allowed_types))
        )
    if "enum" in schema:
        choices = (
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        )
        checks["enum"] = json_text.isin(*choices)
    if "pattern" in schema:
        checks["pattern"] = string.rlike(schema["pattern"])
    if additional_schema is False:
        checks["additionalProperties"] = F.array_size(additional_values) == 0

    violations = [
        F.when(~is_valid, F.array(F.lit(f"{path}: {key}")))
        for key, is_valid in checks.items()
    ]
    for name in schema.get("required", ()):
        is_present = F.map_contains_key(fields, name)
        violations.append(
            F.when(~is_present, F.array(F.lit(f"{path}.{name}: required")))
        )
    violations += [
        find_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        violations.append(
            _find_element_violations(elements, schema["items"], f"{path}[*]")
        )
    if isinstance(additional_schema, Mapping):
        violations.append(
            _find_element_violations(additional_values, additional_schema, f"{path}.*")
        )
    return F.flatten(F.array_compact(F.array(*violations).cast("array<array<string>>")))


def _find_element_violations(values: Column, schema: Mapping, path: str) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(values, lambda x: find_violations(x, schema, path)))
    )
