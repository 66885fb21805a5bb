"""Operations for preparing language-model training data at corpus scale.

Every operator takes and returns DataFrames and keeps its own interface;
``leadlens.llm.jobs`` applies them to whole tables.
"""
