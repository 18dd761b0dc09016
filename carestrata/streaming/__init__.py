"""Structured Streaming jobs that incrementally update tables as feeds arrive.

No job uses a watermark, so a row that arrives years late still corrects its month. The only state is the source
checkpoint and the stored tables, and every batch can be replayed without losing or duplicating rows.
"""
