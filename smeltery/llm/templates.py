"""A small, sandboxed language for chat templates, compiled to closures.

A template is text with one loop over the conversation, and may have text before and after it::

    {{ bos }}{% for m in messages %}<{{ upper(m.role) }}>
    {%- if m.role == 'assistant' %}{% generation %}{{ m.text }}{% endgeneration %}
    {%- else %}{{ trim(m.text) }}{% endif %}{% endfor %}

Tags are ``for``, ``if`` with ``elif`` and ``else``, and ``generation``, which marks the model's training targets.
``{# ... #}`` is a comment, and a dash inside a delimiter strips adjacent whitespace. Expressions support literals,
the given constants, the message's ``role`` and ``text``, ``loop.index``, ``loop.first`` and ``loop.last``, comparisons,
``+``, ``%``, ``and``, ``or``, ``not``, ``a if test else b`` and the ``FUNCTIONS``. Anything else is rejected at
compile time, and template source is never passed to ``eval`` or ``exec``.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_TAG = re.compile(
    r"(?:\s*\{([{%#])-|\{([{%#]))(.*?)(?:-([}%#])\}\s*|([}%#])\})", re.DOTALL
)


class TemplateError(ValueError):
    """The template is malformed or uses a construct that the sandbox doesn't allow."""


class Turn(NamedTuple):
    """The variables available in the loop body. The index is 1-based."""

    role: str
    text: str
    index: int
    first: bool
    last: bool


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable[..., Any]
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or block."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class ShortCircuit:
    """A short-circuiting boolean operation: ``or`` if ``decisive`` is true, otherwise ``and``."""

    first: Node
    second: Node
    decisive: bool


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order."""

    nodes: tuple[Node, ...]
    generated: bool = False


Node = Constant | Field | Call | Conditional | ShortCircuit | Block


@dataclass
class Output:
    """A buffer of rendered text, with the spans written inside ``generation`` tags."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


class Template:
    """A compiled template. ``tree`` holds the constant-folded blocks before, inside and after its loop."""

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.tree = tuple(map(fold, _Parser(source, constants or {}).template()))
        self._opening, self._each_turn, self._closing = map(_compile_node, self.tree)

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        offset: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` pairs and return the text with its generation spans, in code points.

        The messages may be a chunk of a conversation of ``total_turns`` turns, with ``offset`` turns before them.
        Concatenating the rendered chunks gives the same text as rendering the whole conversation.
        """
        output = Output()
        total_turns = len(messages) if total_turns is None else total_turns
        if offset == 0:
            self._opening(None, output)
        for index, (role, text) in enumerate(messages, offset + 1):
            self._each_turn(
                Turn(role, text, index, index == 1, index == total_turns), output
            )
        if offset + len(messages) == total_turns:
            self._closing(None, output)
        return "".join(output.pieces), output.generated


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, Any]):
        self._tokens = _tokens(source)
        self._constants = constants
        self._message: str | None = None

    def template(self) -> tuple[Block, Block, Block]:
        prefix, _, loop_header = self._block("for")
        if not (loop_match := re.fullmatch(r"(\w+) +in +messages", loop_header)):
            raise TemplateError(
                "a template needs one loop of the form {% for message in messages %}"
            )
        self._message = loop_match[1]
        loop_body = self._block("endfor")[0]
        self._message = None
        return prefix, loop_body, self._block("")[0]

    def _block(self, *end_tags: str) -> tuple[Block, str, str]:
        """Parse up to an end tag and return the block, that tag and its argument. An empty tag means end of input."""
        nodes = []
        for tag, argument in self._tokens:
            match tag:
                case _ if tag in end_tags:
                    return Block(tuple(nodes)), tag, argument
                case "<text>":
                    nodes.append(Constant(argument))
                case "<value>":
                    nodes.append(self._expression(argument))
                case "if":
                    nodes.append(self._conditional(argument))
                case "generation":
                    nodes.append(
                        Block(self._block("endgeneration")[0].nodes, generated=True)
                    )
                case _:
                    break
        raise TemplateError(
            f"expected {end_tags[-1] or 'the end'} and found {tag or 'the end'}"
        )

    def _conditional(self, test: str) -> Conditional:
        condition = self._expression(test)
        then, tag, argument = self._block("elif", "else", "endif")
        if tag == "elif":
            return Conditional(condition, then, self._conditional(argument))
        return Conditional(
            condition, then, self._block("endif")[0] if tag == "else" else Block(())
        )

    def _expression(self, source: str) -> Node:
        try:
            return self._allowed(ast.parse(source, mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"can't read the expression {source!r}") from error

    def _allowed(self, node: ast.expr) -> Node:
        """Convert a Python AST expression to a template node, rejecting syntax that isn't on the allowlist."""
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute(ast.Name(variable), "role" | "text" as name) if (
                variable == self._message
            ):
                return Field(name)
            case ast.Attribute(
                ast.Name("loop"), "index" | "first" | "last" as name
            ) if self._message:
                return Field(name)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return self._call(FUNCTIONS[name], argument)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return self._call(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(ast.Not(), operand):
                return self._call(operator.not_, operand)
            case ast.List(items) | ast.Tuple(items):
                return self._call(lambda *values: values, *items)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self._allowed, (test, then, otherwise)))
            case ast.BoolOp(op, values):
                return reduce(
                    partial(ShortCircuit, decisive=isinstance(op, ast.Or)),
                    map(self._allowed, values),
                )
        raise TemplateError(f"{ast.unparse(node)!r} isn't allowed here")

    def _call(self, function: Callable[..., Any], *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(self._allowed, arguments)))


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    position = 0
    for tag in _TAG.finditer(source):
        opener = tag[1] or tag[2]
        content = tag[3].strip()
        closer = tag[4] or tag[5]
        if closer != opener.replace("{", "}") or (opener == "%" and not content):
            raise TemplateError(f"malformed tag {tag[0].strip()!r}")
        yield "<text>", source[position : tag.start()]
        if opener == "{":
            yield "<value>", content
        elif opener == "%":
            name, _, argument = content.partition(" ")
            yield name, argument.strip()
        position = tag.end()
    if re.search(r"\{[{%#]", source[position:]):
        raise TemplateError("a tag is never closed")
    yield "<text>", source[position:]
    yield "", ""


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"a constant expression fails: {error}") from error
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case ShortCircuit(left, right, is_or):
            if isinstance(left := fold(left), Constant):
                return left if bool(left.value) == is_or else fold(right)
            return ShortCircuit(left, fold(right), is_or)
        case Block(nodes, generated):
            merged: list[Node] = []
            for child in map(fold, nodes):
                for item in (
                    child.nodes
                    if isinstance(child, Block) and not child.generated
                    else [child]
                ):
                    if (
                        isinstance(item, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        merged[-1] = Constant(f"{merged[-1].value}{item.value}")
                    elif item != Constant(""):
                        merged.append(item)
            return Block(tuple(merged), generated)
    return node


def _compile_node(node: Node) -> Callable[[Turn | None, Output], Any]:
    """Compile a node to a closure that evaluates it. Blocks write directly to the output and return None."""
    match node:
        case Constant(value):
            return lambda turn, output: value
        case Field(name):
            field_index = Turn._fields.index(name)
            return lambda turn, output: turn[field_index]
        case Call(function, arguments):
            compiled_args = tuple(map(_compile_node, arguments))
            return lambda turn, output: function(
                *[arg(turn, output) for arg in compiled_args]
            )
        case Conditional():
            test, then, otherwise = map(
                _compile_node, (node.test, node.then, node.otherwise)
            )
            return lambda turn, output: (
                then(turn, output) if test(turn, output) else otherwise(turn, output)
            )
        case ShortCircuit(decisive=is_or):
            left, right = map(_compile_node, (node.first, node.second))
            return lambda turn, output: (
                result
                if bool(result := left(turn, output)) == is_or
                else right(turn, output)
            )
    steps = tuple(map(_compile_node, node.nodes))
    generated = node.generated

    def render_block(turn: Turn | None, output: Output) -> None:
        start = output.length
        num_prior_spans = len(output.generated)
        for step in steps:
            if (value := step(turn, output)) is not None:
                output.pieces.append(text := str(value))
                output.length += len(text)
        if generated:
            output.generated[num_prior_spans:] = [(start, output.length)]

    return render_block
