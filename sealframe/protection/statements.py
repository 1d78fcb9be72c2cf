"""Validation of reader-supplied SQL before Spark analyzes it.

Validation traverses the entire unresolved logical plan from Spark's own parser, so it cannot be
bypassed with alternative syntax, comments or nesting.
"""

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Allowlist of read-only query operators. All others, such as scripts and commands, are rejected.
_ALLOWED_OPERATORS = frozenset("""
    Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit
    LocalRelation Offset OneRowRelation PipeOperator Pivot Project RepartitionByExpression Sample
    Sort SubqueryAlias Union Unpivot UnresolvedHaving UnresolvedHint UnresolvedInlineTable
    UnresolvedRelation UnresolvedSubqueryColumnAliases UnresolvedTVFAliases
    UnresolvedTableValuedFunction UnresolvedWith WithWindowDefinition
    """.split())

# Built-in functions that invoke Java methods or read a schema file from a user-supplied path.
_UNSAFE_FUNCTIONS = frozenset("""
    java_method reflect try_reflect
    from_avro schema_of_avro to_avro from_protobuf to_protobuf from_xml schema_of_xml
    """.split())


def validate_query_relations(
    spark: SparkSession, statement: str, tables: Collection[str]
) -> set[str]:
    """Validate a read-only query and return the lowercase names of the relations it references.

    The query may reference only `tables` and its own CTEs, and call only safe built-in functions.
    Anything else raises `PermissionError`.
    """
    state = spark._jsparkSession.sessionState()
    is_operator = _make_instance_check(
        spark, "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan"
    )
    referenced = set()
    allowed = {name.lower() for name in tables}
    for node_type, node in _walk_tree_fields(
        spark, state.sqlParser().parsePlan(statement)
    ):
        if "UnresolvedIdentifier" in node_type or (
            node_type not in _ALLOWED_OPERATORS and is_operator(node)
        ):
            raise PermissionError(f"a reader's query must not use {node_type}")
        if node_type == "UnresolvedRelation":
            referenced.add(_get_unqualified_name(node.multipartIdentifier()))
        elif node_type == "UnresolvedWith":
            allowed.update(
                cte._1().lower()
                for cte in _iterate_java(node.cteRelations().iterator())
            )
        elif node_type in ("UnresolvedFunction", "UnresolvedTableValuedFunction"):
            name_parts = (
                node.nameParts() if node_type == "UnresolvedFunction" else node.name()
            )
            _check_function(state, _get_unqualified_name(name_parts))
        elif node_type == "UnresolvedGenerator":
            _check_function(state, node.name().unquotedString().lower())
    if unknown := referenced - allowed:
        raise PermissionError(
            f"a reader's query must not read {', '.join(sorted(unknown))}"
        )
    return referenced


def _get_unqualified_name(name_parts: JavaObject) -> str:
    if name_parts.size() > 1:
        raise PermissionError(
            f"a reader's query must not name {name_parts.mkString('.')}"
        )
    return name_parts.head().lower()


def _check_function(state: JavaObject, name: str) -> None:
    identifier = state.sqlParser().parseFunctionIdentifier(
        f"`{name.replace('`', '``')}`"
    )
    if name in _UNSAFE_FUNCTIONS or not state.catalog().isBuiltinFunction(identifier):
        raise PermissionError(f"a reader's query must not call {name}")


def _walk_tree_fields(
    spark: SparkSession, tree: JavaObject
) -> Iterator[tuple[str, JavaObject]]:
    """Traverse all node fields depth-first, yielding (class name, object) per Scala Product."""
    is_collection = _make_instance_check(spark, "scala.collection.Iterable")
    is_product = _make_instance_check(spark, "scala.Product")
    stack = [tree]
    while stack:
        node = stack.pop()
        if not isinstance(node, JavaObject):
            continue
        if is_collection(node):
            stack.extend(_iterate_java(node.iterator()))
        elif is_product(node):
            yield node.productPrefix(), node
            stack.extend(_iterate_java(node.productIterator()))


def _iterate_java(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


def _make_instance_check(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)._java_lang_class.isInstance
