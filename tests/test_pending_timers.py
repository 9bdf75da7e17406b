"""Timers of per-record callbacks are found without searching all that are pending."""

from tempest.operators.user_code import Context


class Time(int):
    compared = 0

    def __lt__(self, other):
        Time.compared += 1
        return int(self) < int(other)

    def __le__(self, other):
        Time.compared += 1
        return int(self) <= int(other)


def test_many_pending_timers():
    ctx = Context(key=("a",))
    for t in range(2000):
        ctx.register_timer(Time(t + 5000))
        assert ctx.next_timer(Time(t)) is None
    assert Time.compared < 20_000
    ctx.delete_timer(5000)
    ctx.delete_timer(5001)
    ctx.register_timer(Time(5001))
    ctx.register_timer(Time(5001))
    assert [ctx.next_timer(5002) for _ in range(3)] == [5001, 5002, None]
