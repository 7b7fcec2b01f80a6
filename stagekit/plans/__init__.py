"""The retail sales staging jobs and the quality reports built on the operators.

Every public function named after a report or job takes ``(spark, root)``, where ``root`` is the
folder holding the landing extracts, and returns a lazy DataFrame (jobs that publish files write
them first and return what they published).
"""
