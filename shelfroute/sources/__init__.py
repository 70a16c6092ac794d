"""Reading declared tables, materializing intermediate results and publishing outputs."""
