"""Execution planning utilities: sort orders, slicing of large groups, salting and shared storage."""
