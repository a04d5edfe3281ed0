"""Compile license templates in SPDX markup to word-level nondeterministic finite automata (NFAs).

``<<beginOptional>>...<<endOptional>>`` marks an optional region and may be nested.
``<<var;name="...";match="...">>`` marks a variable region. It matches one of the listed alternatives for a
pattern like ``is|are``, a bounded number of words for a pattern like ``.{0,80}``, and any number of words
otherwise. All other words are mandatory and must appear in order. ASCII case, punctuation and whitespace
are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

_ANY_WORD = b" "
_WORD_TRANSLATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class Automaton(NamedTuple):
    """An NFA where state ``i`` consumes ``reads[i]`` and moves to ``follows[i]``. State ``len(reads)`` accepts."""

    reads: list[bytes]
    follows: list[frozenset[int]]
    entries: dict[bytes, list[int]]
    mandatory: frozenset[bytes]

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Find the ``[start, end)`` span of every match not contained in another, in one pass over ``words``."""
        spans = []
        active_states = {}
        wildcard_entries = self.entries.get(_ANY_WORD, [])
        for position, word in enumerate(words):
            if not (active_states or wildcard_entries or word in self.entries):
                continue
            for state in (*self.entries.get(word, ()), *wildcard_entries):
                active_states.setdefault(state, position)
            # When several partial matches reach the same state, only the earliest start is needed.
            next_states = {}
            for state, start in active_states.items():
                if self.reads[state] in (word, _ANY_WORD):
                    for successor in self.follows[state]:
                        next_states[successor] = min(
                            start, next_states.get(successor, start)
                        )
            if (start := next_states.pop(len(self.reads), None)) is not None:
                while spans and spans[-1][0] >= start:
                    spans.pop()
                spans.append((start, position + 1))
            active_states = next_states
        return spans


def _parse_alternatives(pattern: str) -> list[tuple[list[bytes], int]]:
    """Parse a variable's pattern into ``(words, min_words)`` alternatives, or ``[]`` if any words may match."""
    if re.fullmatch(r"[\w |'-]*", pattern.replace("\\.", " ")):
        return [
            (words, len(words))
            for words in map(split_words, pattern.encode().split(b"|"))
        ]
    if lengths := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern):
        return [([_ANY_WORD] * ((int(lengths[2]) + 1) // 2), min(int(lengths[1]), 1))]
    return []


def compile_template(markup: str) -> Automaton:
    """Compile a template to an NFA. Raises ``ValueError`` if the markup is invalid or has no mandatory word."""
    # Nodes are word boundaries. An epsilon transition moves to a later node without consuming a word.
    arcs: list[tuple[object, bytes, object]] = []
    epsilon_arcs = defaultdict(list)
    mandatory = set()
    optional_stack = []

    def add_sequence(node: object, words: list[bytes]) -> list[object]:
        nodes = [node, *(object() for _ in words)]
        arcs.extend(zip(nodes, words, nodes[1:], strict=False))
        return nodes

    def merge_nodes(nodes: list[object]) -> object:
        merged = object()
        for node in nodes:
            epsilon_arcs[node].append(merged)
        return merged

    def add_variable(node: object, tag: str) -> object:
        pattern = (
            match_attribute[1]
            if (match_attribute := re.search(r'match="([^"]*)"', tag))
            else ".+"
        )
        if alternatives := _parse_alternatives(pattern):
            return merge_nodes(
                [
                    end
                    for words, min_words in alternatives
                    for end in add_sequence(node, words)[min_words:]
                ]
            )
        loop = merge_nodes(
            [node if pattern == ".*" else add_sequence(node, [_ANY_WORD])[-1]]
        )
        arcs.append((loop, _ANY_WORD, loop))
        return loop

    start_node = current_node = object()
    for index, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
        if index % 2 == 0:
            current_node = add_sequence(
                current_node, words := split_words(part.encode())
            )[-1]
            mandatory.update(() if optional_stack else words)
        elif part.startswith("beginOptional"):
            optional_stack.append(current_node)
        elif part == "endOptional" and optional_stack:
            current_node = merge_nodes([optional_stack.pop(), current_node])
        elif part.startswith("var"):
            current_node = add_variable(current_node, part)
        else:
            raise ValueError(f"unexpected <<{part}>>")
    if optional_stack or not mandatory:
        raise ValueError(
            "an optional region is not closed"
            if optional_stack
            else "the template has no mandatory word"
        )

    outgoing_states = defaultdict(set, {current_node: {len(arcs)}})
    for state, (node, _, _) in enumerate(arcs):
        outgoing_states[node].add(state)

    def epsilon_closure(node: object) -> frozenset[int]:
        return frozenset(outgoing_states[node]).union(
            *map(epsilon_closure, epsilon_arcs[node])
        )

    entries = defaultdict(list)
    for state in epsilon_closure(start_node):
        entries[arcs[state][1]].append(state)
    reads = [word for _, word, _ in arcs]
    follows = [epsilon_closure(node) for _, _, node in arcs]
    return Automaton(reads, follows, dict(entries), frozenset(mandatory))
