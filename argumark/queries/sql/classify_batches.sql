WITH @corpus_scores
SELECT item AS pos, ineffective, adequate, effective FROM first_fold
