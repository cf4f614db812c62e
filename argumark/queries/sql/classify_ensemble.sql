WITH @corpus_scores, @ensemble
SELECT item AS pos, ineffective, adequate, effective FROM ensemble
