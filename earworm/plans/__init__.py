"""Jobs: each takes a session and the folder holding the tables and returns a DataFrame.

Write jobs also perform their write (to the path given, or to a fresh folder
under the session's checkpoint root) and return what they produced.
"""
