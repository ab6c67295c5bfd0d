"""Event feed jobs that read from and write to paths. Each is available as a ``python -m eventweir`` command.

Streaming jobs read landing directories and resume from their checkpoint. The ``delay`` option sets how long a job
waits for late data before emitting a result. Unless noted otherwise, rows arriving after that trigger corrections.
"""
