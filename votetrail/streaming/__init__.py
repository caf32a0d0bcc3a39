"""Streaming jobs that incrementally update stored tables as files and events arrive.

Records can arrive weeks late and must not be dropped, so there is no watermark and results are
never final. Each batch recomputes the affected rows and commits under the batch's tag, which makes
replays idempotent.
"""
