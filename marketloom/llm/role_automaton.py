"""Minimum-cost edits that turn a role sequence into a valid dialogue, memoized across common suffixes.

A conversation's *signature* has one symbol per turn: ``s``, ``u``, ``a`` or ``o`` for system, user, assistant or any
other role, in upper case if the turn is truncated, and ``x`` for a turn that must be deleted. The remaining cost of a
conversation depends only on the remaining signature and the current state of the grammar ``(s?(ua)+)?``. Signatures
are therefore merged by suffix into a directed acyclic word graph (DAWG) with one node per distinct suffix. Each node
is solved once for all four states, using the results of its successor.
"""

import math
from array import array
from dataclasses import dataclass
from os.path import commonprefix

DELETE, INSERT, KEEP, REROLE = "DIKR"
INVALID_ROLE = "x"

_START, _PROMPTED, _ASKED, _ANSWERED = _STATES = range(4)
_ACCEPTING_STATES = (_START, _ANSWERED)
# For each state, the next state for every role it accepts.
_ROLE_TRANSITIONS = (
    {"s": _PROMPTED, "u": _ASKED},
    {"u": _ASKED},
    {"a": _ANSWERED},
    {"u": _ASKED},
)
# The next state after an insertion or role change: each state accepts exactly one of user and assistant.
_NEW_ROLE_TRANSITIONS = (_ASKED, _ASKED, _ANSWERED, _ASKED)


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. Keeping a turn is free; a ``truncated`` turn adds a penalty unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError("no edit may gain, and inserting must cost something")


class SuffixAutomaton:
    """An automaton built incrementally from the signatures passed to ``repair``.

    When the input is sorted by reversed signature, signatures that share a node are adjacent. A node that is not on
    the latest signature's path is then never needed again, so only one signature's nodes are kept in memory.

    For each state, a node stores the remaining cost and the first edit of the optimal edit script (the audit). That
    edit leads to a single node and state, whose script is the remainder, so scripts share suffixes just as signatures
    do. For the same reason, the first edit is enough to break ties between scripts of equal cost.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        self.costs = costs
        self.solved_nodes = 0
        self._backwards, self._answer = "", (0, "")
        self._to_go, self._edits = array("q"), []
        self._add_node(
            [(0 if state in _ACCEPTING_STATES else math.inf, "") for state in _STATES]
        )

    def repair(self, reversed_signature: str) -> tuple[int, str]:
        """Return the minimum cost and its edit script for a reversed signature, breaking ties in ASCII order."""
        if reversed_signature != self._backwards:
            prefix_len = len(commonprefix([self._backwards, reversed_signature]))
            del (
                self._to_go[len(_STATES) * (prefix_len + 1) :],
                self._edits[len(_STATES) * (prefix_len + 1) :],
            )
            for symbol in reversed_signature[prefix_len:]:
                next_costs = self._to_go[-len(_STATES) :]
                self._add_node(
                    [self._best_use(symbol, state, next_costs) for state in _STATES]
                )
            self._backwards, self._answer = reversed_signature, (
                self._to_go[-len(_STATES)],
                self._audit(reversed_signature),
            )
        return self._answer

    def _best_use(self, symbol: str, state: int, next_costs: array) -> tuple[int, str]:
        """Return the lowest-cost ``(cost, edit)`` pair that consumes this turn."""
        candidates = [(self.costs.delete + next_costs[state], DELETE)]
        if symbol != INVALID_ROLE:
            penalty = self.costs.truncated * symbol.isupper()
            candidates.append(
                (
                    penalty
                    + self.costs.rerole
                    + next_costs[_NEW_ROLE_TRANSITIONS[state]],
                    REROLE,
                )
            )
            if symbol.lower() in _ROLE_TRANSITIONS[state]:
                candidates.append(
                    (
                        penalty + next_costs[_ROLE_TRANSITIONS[state][symbol.lower()]],
                        KEEP,
                    )
                )
        return min(candidates)

    def _add_node(self, best: list[tuple[float, str]]) -> None:
        # Insertions stay on the same node. Two passes suffice, as further insertions reach no new states.
        for _ in range(2):
            best = [
                min(
                    best[state],
                    (self.costs.insert + best[_NEW_ROLE_TRANSITIONS[state]][0], INSERT),
                )
                for state in _STATES
            ]
        self._to_go.extend(cost for cost, _ in best)
        self._edits.extend(edit for _, edit in best)
        self.solved_nodes += 1

    def _audit(self, reversed_signature: str) -> str:
        edit_script = []
        node = len(reversed_signature)
        state = _START
        while edit := self._edits[len(_STATES) * node + state]:
            edit_script.append(edit)
            if edit == KEEP:
                state = _ROLE_TRANSITIONS[state][reversed_signature[node - 1].lower()]
            elif edit != DELETE:
                state = _NEW_ROLE_TRANSITIONS[state]
            node -= edit != INSERT
        return "".join(edit_script)
