"""Streaming jobs that incrementally maintain tables from the observation log.

Observations can arrive years late and must never be dropped, so no job uses a watermark. Each job keeps bounded
state per key and produces the same table regardless of arrival order or batching. A job's target folder holds both
its tables and its checkpoint, so restarting with the same folder resumes the job.
"""
