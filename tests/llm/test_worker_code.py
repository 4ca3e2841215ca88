"""What Python workers remember between tasks."""

import weakref

from cardledger.llm import worker_code


class Looped:
    def __init__(self):
        self.own = lambda: self


def test_forgotten_objects_are_freed_at_once():
    kept = weakref.ref(worker_code.remembered(Looped))
    assert kept() is not None
    worker_code.forget()
    assert kept() is None
