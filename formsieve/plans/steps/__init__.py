"""Individual workflow steps, each exposed as a standalone job.

Each returns one intermediate table, which helps when debugging unexpected results. They also serve as
usage examples of the functions and operators for building custom workflows.
"""
