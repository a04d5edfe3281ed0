SELECT _id, quartier FROM harmonized_documents
