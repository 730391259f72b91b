"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. A *documents* DataFrame has an integer
``doc_id`` column and a ``text`` column, and may have others. Several operators scan their input
more than once, so pass a materialised table rather than an expensive query plan.
"""
