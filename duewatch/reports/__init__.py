"""Delay and satisfaction reports. Each takes the master table, or a projection with the columns it requires."""
