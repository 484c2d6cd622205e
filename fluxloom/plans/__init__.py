"""Domain logic expressed as DataFrame transformations that write no outputs."""
